"""Every deterministic job against its DuckDB reference statement, on two table folders."""

from __future__ import annotations

import os

import duckdb
import pytest

from cartcast.plans import jobs
from cartcast.plans.reference_sql import REFERENCE_SQL
from cartcast.streaming import jobs as streaming_jobs
from tests.conftest import assert_same_rows, data_root

TABLES = ("action_log", "shoppers", "catalogue", "review_snapshots", "submitted_picks")


def _folders() -> list[str]:
    root = data_root()
    out = [os.path.join(root, "sf0.01")]
    odd = os.path.join(os.path.dirname(root.rstrip("/")), "odd")
    for candidate in (os.path.join(root, "odd"), odd):
        if os.path.isdir(candidate):
            out.append(candidate)
            break
    return out


def _job(name: str):
    return getattr(jobs, name, None) or getattr(streaming_jobs, name)


def _duckdb_rows(folder: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).fetchall(), [d[0] for d in con.description]


@pytest.mark.parametrize("folder", _folders(), ids=os.path.basename)
@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_job_matches_reference(spark, folder, name):
    expected, columns = _duckdb_rows(folder, REFERENCE_SQL[name])
    df = _job(name)(spark, folder)
    assert df.columns == columns
    assert_same_rows(df.collect(), expected)
