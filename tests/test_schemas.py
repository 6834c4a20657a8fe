"""Every library query keeps its documented output schema."""

import pytest

from conftest import data_dir
from ledgerlens.plans import queries as Q
from query_schemas import SCHEMAS


@pytest.mark.parametrize("name", sorted(SCHEMAS))
def test_schema(spark, name):
    df = getattr(Q, name)(spark, data_dir("sf0.001"))
    got = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in df.schema.fields)
    assert got == SCHEMAS[name]
