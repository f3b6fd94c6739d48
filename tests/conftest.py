import os
from itertools import count

import pytest

from parcelwatch.operators import components, similarity, skew
from parcelwatch.session import build_session, configured
from parcelwatch.sources import ranges, storage
from tests.builders import write_tables
from tests.hostile_tables import write_adversarial_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session in a non-UTC time zone with DST, to verify that results are time zone independent."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.driver.memory": "4g",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def samples():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample_dir(samples):
    return f"{samples}/sf0.01"


@pytest.fixture(scope="session")
def large_sample_dir(samples):
    return f"{samples}/sf0.1"


@pytest.fixture(scope="session")
def hostile_dir(tmp_path_factory):
    return write_adversarial_tables(tmp_path_factory.mktemp("hostile"), seed=1)


@pytest.fixture
def tables(tmp_path):
    """Return a factory that writes rows as a new set of input tables and returns their directory."""
    counter = count()
    return lambda **rows: write_tables(tmp_path / f"input{next(counter)}", **rows)


@pytest.fixture
def output_dir(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def narrow_ranges(monkeypatch):
    """Make small tables span multiple id ranges and small orders span multiple blocks."""
    monkeypatch.setattr(ranges, "RANGE_BITS", 7)
    monkeypatch.setattr(ranges, "MAX_RANGES", 4)
    monkeypatch.setattr(ranges, "BLOCK_BITS", 5)


@pytest.fixture
def as_if_large(spark, monkeypatch, narrow_ranges):
    """Lower all size thresholds so that small tables exercise the code paths for large, skewed data."""
    monkeypatch.setattr(storage, "SMALL_BYTES", 1500)
    monkeypatch.setattr(skew, "MIN_PIECE_ROWS", 4)
    monkeypatch.setattr(skew, "SAMPLES_PER_PIECE", 8)
    monkeypatch.setattr(components, "EDGES_PER_CHUNK", 200)
    monkeypatch.setattr(similarity, "CROWDED_BLOCK_TEXTS", 5)
    monkeypatch.setattr(similarity, "MAX_PAIRED_SIZE", 12)
    with configured(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.files.openCostInBytes": "8k",
        },
    ):
        yield
