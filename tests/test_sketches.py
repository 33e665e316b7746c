"""Approximate summaries against exact answers computed by brute force."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow.parquet as pq

from cartcast.plans import jobs


def _events(folder: str):
    log = pq.read_table(os.path.join(folder, "action_log.parquet")).to_pandas()
    log = log[log["cate"] == "8"].copy()
    log["user"] = log["user_id"].str.split(".").str[0].astype("int64")
    log["day"] = [(dt.date.fromisoformat(t[:10]) - dt.date(2016, 1, 1)).days + 1 for t in log["time"]]
    return log


def test_daily_distinct_users_within_tolerance(spark, sf001):
    exact = _events(sf001).groupby("day")["user"].nunique().to_dict()
    got = {r.day: r.users for r in jobs.approx_daily_distinct_users(spark, sf001).collect()}
    assert got.keys() == exact.keys()
    for day, n in exact.items():
        assert abs(got[day] - n) <= max(1, 0.05 * n)


def test_top_products_are_the_busiest(spark, sf001):
    counts = _events(sf001).groupby("sku_id").size().sort_values(ascending=False)
    x = counts.iloc[19]
    got = {r.product_id: r.events for r in jobs.approx_top_products(spark, sf001).collect()}
    assert len(got) == 20
    assert all(got[p] == counts[p] for p in got)
    assert set(counts[counts > 1.01 * x].index) <= set(got)
    assert all(counts[p] >= 0.99 * x for p in got)


def test_pair_quantiles_rank_within_one_percent(spark, sf001):
    log = _events(sf001)
    window = log[(log["day"] >= 51) & (log["day"] <= 101)]
    m = window.groupby(["user", "sku_id"]).size().sort_values().to_numpy()
    got = {r.q: r.value for r in jobs.events_per_pair_quantiles(spark, sf001).collect()}
    assert got[1.0] == m.max()
    n = len(m)
    for q in (0.5, 0.9, 0.99):
        lo = (m < got[q]).sum()
        hi = (m <= got[q]).sum()
        target = q * n
        assert lo - 0.01 * n <= target <= hi + 0.01 * n, (q, got[q], lo, hi, target)
