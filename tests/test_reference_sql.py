"""Every analysis with reference SQL returns the same rows as that SQL on the landed tables."""

import os

import duckdb
import pytest

from delayscope.plans import landed_queries
from delayscope.plans.reference_sql import reference_sql
from tests.compare import assert_same_rows
from tests.conftest import data_dir

TABLES = ["update_messages", "delay_messages", "routes", "stops", "route_delay_daily", "feed_snapshots",
          "trips", "calendar", "stop_times"]
SQL = reference_sql()
# Scale folders to compare on; REFERENCE_SQL_FOLDERS (comma-separated) overrides.
FOLDERS = [f for f in os.environ.get("REFERENCE_SQL_FOLDERS", "sf0.01,odd").split(",") if f]


def run_sql(folder, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("folder_name", FOLDERS)
@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql(spark, name, folder_name):
    folder = data_dir() / folder_name
    if not (folder / "update_messages.parquet").exists():
        pytest.skip(f"no {folder_name} tables")
    actual = getattr(landed_queries, name)(spark, str(folder))
    expected = run_sql(folder, SQL[name])
    assert_same_rows(actual.collect(), expected, f"{name} on {folder_name}")
