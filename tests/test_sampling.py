"""Seeded sampling: bounds, repeatability across partitionings, positives kept."""

from __future__ import annotations

import math

from cartcast.operators import sampling


def _set(spark, negatives=20000, positives=50):
    rows = [(u, 1, 0) for u in range(negatives)] + [(u, 2, 1) for u in range(positives)]
    return spark.createDataFrame(rows, "user_id bigint, product_id bigint, label int")


def test_sample_size_bounds_and_repeatability(spark):
    df = _set(spark)
    n = 20000
    for replace in (True, False):
        for f in (0.01, 0.2):
            got = sampling.sample_negatives(df, f, 2, replace)
            count = got.count()
            assert abs(count - f * n) <= 4 * math.sqrt(f * n) + 2
            assert got.where("label <> 0").count() == 0
            a = sorted(map(tuple, sampling.sample_negatives(df.repartition(1), f, 2, replace).collect()))
            b = sorted(map(tuple, sampling.sample_negatives(df.repartition(7), f, 2, replace).collect()))
            assert a == b


def test_with_replacement_repeats_rows(spark):
    got = sampling.sample_negatives(_set(spark), 1.0, 2, True)
    counts = got.groupBy("user_id").count()
    assert counts.where("count > 1").count() > 0


def test_rebalance_keeps_every_positive_once(spark):
    got = sampling.rebalance(_set(spark), 0.01, 2)
    positives = got.where("label = 1")
    assert positives.count() == 50 and positives.distinct().count() == 50


def test_poisson_thresholds_are_a_cdf():
    t = sampling.poisson_thresholds(0.01)
    assert abs(t[0] - math.exp(-0.01)) < 1e-15 and t == sorted(t) and t[-1] > 1 - 1e-14
