import os
import tempfile

import duckdb
import pytest

from reelscope.session import build_session

TABLES = ["catalog", "providers", "listing_pages", "title_details", "grid_pages", "title_pages",
          "api_items", "html_items", "crawl_loads"]


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", 8, app_name="reelscope-tests",
                            **{"spark.checkpoint.dir": tempfile.mkdtemp(prefix="reelscope-tests-")})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_root(), "odd")


def duck(tables_dir: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def normalize(rows):
    """Rows as sorted tuples of comparable values (floats rounded to 9 places)."""
    def norm(v):
        if isinstance(v, float):
            return round(v, 9)
        if hasattr(v, "as_tuple"):
            return float(v)
        if isinstance(v, list):
            return tuple(v)
        return v
    return sorted((tuple(norm(v) for v in r) for r in rows), key=repr)
