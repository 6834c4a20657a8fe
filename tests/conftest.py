import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(__file__))

from ledgerlens.session import build_session


def data_dir(scale: str) -> str:
    """A table folder (sf0.001, sf0.01, sf0.1) under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]", shuffle_partitions=8,
        extra_conf={"spark.driver.memory": "8g",
                    "spark.checkpoint.dir": tempfile.mkdtemp(prefix="ledgerlens-test-")})
    yield session
    session.stop()
