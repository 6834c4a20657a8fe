"""Preparation of language-model training text: filtering, deduplication, mixing, token files.

Each module holds one operator that takes and returns DataFrames; ``queries``
applies the operators to a folder of tables. Python functions that run inside
tasks travel with the job, so executors need no installed copy of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
