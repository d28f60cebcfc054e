"""Shared fixtures: one local Spark session, the stored test tables and a DuckDB comparer."""

from __future__ import annotations

import decimal
import os
import sys
import tempfile
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import SparkSession

REPO = Path(__file__).resolve().parents[1]
TABLES = [
    "shop_orders",
    "order_lines",
    "payments",
    "reviews",
    "products",
    "sellers",
    "shoppers",
    "passengers",
    "applicants",
    "score_requests",
]


def data_root() -> Path:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.exit("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1", returncode=2)
    return Path(root)


@pytest.fixture(scope="session")
def sf001() -> str:
    return str(data_root() / "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return str(data_root() / "sf0.001")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    odd = data_root() / "odd"
    if not odd.exists():
        pytest.skip("no odd tables next to the scale folders")
    return str(odd)


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    # Python workers must import the package too.
    os.environ["PYTHONPATH"] = os.pathsep.join(p for p in [str(REPO), os.environ.get("PYTHONPATH", "")] if p)
    if str(REPO) not in sys.path:
        sys.path.insert(0, str(REPO))
    session = (
        SparkSession.builder.master("local[*]")
        .appName("tablelens-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tablelens-test-checkpoints-"))
    yield session
    session.stop()


@pytest.fixture
def tmp_dir(tmp_path) -> str:
    return str(tmp_path)


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return float(v)
    return v


def normalise(rows) -> list[tuple]:
    """Rows as sorted tuples, doubles rounded to 6 places and decimals as floats."""
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


class DuckOracle:
    """Runs SQL over the stored tables of one folder, registered as views under their names."""

    def __init__(self, data_dir: str):
        self.con = duckdb.connect()
        for t in TABLES:
            self.con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")

    def rows(self, sql: str) -> list[tuple]:
        return normalise(self.con.execute(sql).fetchall())


@pytest.fixture(scope="session")
def duck(sf001) -> DuckOracle:
    return DuckOracle(sf001)


@pytest.fixture(scope="session")
def duck_odd(odd_dir) -> DuckOracle:
    return DuckOracle(odd_dir)
