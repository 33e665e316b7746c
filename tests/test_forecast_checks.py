"""Pick-list length, ranges of chance, corrected probabilities and shopper summaries against plain versions.

All rows made inside the tests are made up for them.
"""

from __future__ import annotations

import os
import random
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from cartcast.functions.columns import cast_columns
from cartcast.operators import evaluation, features, model, sampling, sketches, suggestions
from cartcast.operators.ranking import ranged, running_totals
from cartcast.plans import jobs
from cartcast.streaming import jobs as streaming
from tests.conftest import assert_same_rows


def test_running_totals_follow_one_ranking_over_many_tasks(spark):
    random.seed(1)
    rows = [(i, random.randint(0, 40), random.randint(0, 3)) for i in range(3000)]
    df = spark.createDataFrame(rows, "id long, score long, n long").repartition(6)
    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(coalesce, "false")  # so small a table would otherwise be one task's
    placed = ranged(df, [F.desc("score"), F.asc("id")]).checkpoint()
    spark.conf.unset(coalesce)
    assert placed.select("_range").distinct().count() > 1
    found = running_totals(placed, {"place": F.lit(1), "upto": F.col("n")})
    total, want = 0, []
    for place, (i, score, n) in enumerate(sorted(rows, key=lambda r: (-r[1], r[0])), 1):
        total += n
        want.append((i, score, n, place, total))
    assert_same_rows(found.collect(), want)


def test_every_length_of_the_pick_list_is_scored(spark, sf001):
    rows = sorted(jobs.pick_list_length(spark, sf001).collect(), key=lambda r: r.n)
    bought = {(r.user_id, r.product_id) for r in jobs.purchase_labels(spark, sf001).collect()}
    buyers = {u for u, _ in bought}
    assert [r.n for r in rows] == list(range(1, len(rows) + 1)) and len(rows) > 100
    for before, r in zip([None, *rows], rows):
        assert r.buyers == len(buyers) and r.pair_hits <= r.user_hits <= r.n
        assert r.score == pytest.approx((r.user_hits + r.pair_hits) / (r.n + len(buyers)))
        if before:
            assert r.probability <= before.probability
            assert 0 <= r.user_hits - before.user_hits <= 1 and 0 <= r.pair_hits - before.pair_hits <= 1
    assert rows[-1].user_hits > 0


def test_hits_by_length_match_a_plain_loop(spark):
    random.seed(2)
    scored = [(u, p, random.choice([0.1, 0.4, 0.9])) for u in range(300) for p in random.sample(range(9), 3)]
    truth = [(u, random.randrange(9)) for u in random.sample(range(400), 120)]
    products = spark.createDataFrame([(p,) for p in range(8)], "product_id long")  # the ninth is no candidate
    picks = evaluation.ranked_picks(spark.createDataFrame(scored, "user_id long, product_id long, probability double"), products,
                                    spark.createDataFrame(truth, "user_id long, product_id long")).checkpoint()
    found = sorted(evaluation.hits_by_length(picks, 120).collect(), key=lambda r: r.n)
    best = {}
    for u, p, score in scored:
        if p < 8:
            best[u] = min(best.get(u, (0, 0)), (-score, p)) if u in best else (-score, p)
    users = pairs = 0
    for r, (score, u, p) in zip(found, sorted((s, u, p) for u, (s, p) in best.items()), strict=True):
        users += u in dict(truth)
        pairs += (u, p) in truth
        assert (r.probability, r.user_hits, r.pair_hits, r.score) == (-score, users, pairs, (users + pairs) / (r.n + 120))


def test_ranges_of_chance_are_those_of_many_plain_draws(spark):
    random.seed(3)
    truth = [(u, u % 7) for u in range(60)]
    lists = {"old": [(u, (u + u // 20) % 7) for u in range(40, 160)], "new": [(u, u % 7) for u in range(20, 120)] + [(20, 5)]}
    frames = {name: spark.createDataFrame(rows, "user_id long, sku_id long") for name, rows in lists.items()}
    found = {(r.list, r.measure): r for r in evaluation.score_confidence(
        frames, spark.createDataFrame(truth, "user_id long, product_id long")).collect()}
    assert len(found) == 21 and {name for name, _ in found} == {"old", "new", "gain"}

    picks, bought = {n: defaultdict(set) for n in lists}, defaultdict(set)
    for name, rows in lists.items():
        for u, p in rows:
            picks[name][u].add(p)
    for u, p in truth:
        bought[u].add(p)
    users = np.arange(160)
    counts = {n: np.array([[bool(own[u]), bool(bought[u]), bool(own[u] and bought[u]), len(own[u]), len(own[u] & bought[u]),
                            bool(own[u] & bought[u])] for u in users], float) for n, own in picks.items()}

    def score(c):
        picked, buyers, hit, pairs, right, served = c
        parts = [(hit / picked, hit / buyers), (right / pairs, served / buyers)]
        return sum(p * r / (p + r) if p + r else 0 for p, r in parts)

    rng = np.random.default_rng(4)
    draws = [rng.multinomial(160, np.full(160, 1 / 160)) for _ in range(4000)]
    plain = {n: np.array([score(d @ c) for d in draws]) for n, c in counts.items()}
    plain["gain"] = plain["new"] - plain["old"]
    for name, values in plain.items():
        r, (low, high) = found[name, "score"], np.percentile(values, [2.5, 97.5])
        assert abs(r.low - low) <= 0.2 * (high - low) and abs(r.high - high) <= 0.2 * (high - low)
    assert found["new", "score"].value == pytest.approx(score(np.ones(160) @ counts["new"]))


def test_measures_with_ranges_equal_the_submission_score(spark, sf001):
    found = {(r.list, r.measure): r for r in jobs.pick_list_confidence(spark, sf001, draws=50).collect()}
    for name, picks in (("submitted", None), ("revised", os.path.join(sf001, "revised_picks.parquet"))):
        for measure, value in jobs.submission_score(spark, sf001, picks=picks).first().asDict().items():
            assert found[name, measure].value == pytest.approx(value)


def test_corrected_probabilities_rise_and_add_up(spark, sf001):
    rows = jobs.calibrated_probabilities(spark, sf001).collect()
    fitted = [r for r in rows if r.cutoff == 96]
    assert {r.cutoff for r in rows} == {96, 101}
    assert sum(r.probability for r in fitted) == pytest.approx(sum(r.label for r in fitted))
    by_raw = sorted((r.raw, r.probability) for r in rows)
    assert all(a[1] <= b[1] + 1e-12 and (a[0] < b[0] or a[1] == b[1]) for a, b in zip(by_raw, by_raw[1:]))


def test_correction_is_the_best_rising_fit(spark):
    random.seed(5)
    rows = [(random.choice([0.1, 0.2, 0.5, 0.6, 0.9]), random.randint(0, 1)) for _ in range(60)]
    scored = spark.createDataFrame(rows, "raw double, label int")
    found = {r.raw: r.probability for r in model.calibrated(scored, scored).collect()}
    pools = []  # neighbours that would fall are pooled
    for raw in sorted({raw for raw, _ in rows}):
        own = [y for x, y in rows if x == raw]
        pools.append([sum(own), len(own), [raw]])
        while len(pools) > 1 and pools[-2][0] * pools[-1][1] >= pools[-1][0] * pools[-2][1]:
            total, n, raws = pools.pop()
            pools[-1] = [pools[-1][0] + total, pools[-1][1] + n, pools[-1][2] + raws]
    assert found == pytest.approx({raw: total / n for total, n, raws in pools for raw in raws})


def test_shoppers_of_any_range_come_from_daily_summaries(spark, sf0001, scratch):
    log = pq.read_table(os.path.join(sf0001, "action_log.parquet"))
    landing, table = os.path.join(scratch, "landing"), os.path.join(scratch, "table")
    os.makedirs(landing)
    for i, part in enumerate((log.slice(0, len(log) // 2), log.slice(len(log) // 3))):  # slices overlap: some rows come twice
        pq.write_table(part, os.path.join(landing, f"log-{i}.parquet"))
        streaming.streaming_daily_shoppers(spark, landing, output=table, pattern="log-*.parquet")
    exact = defaultdict(set)
    for r in jobs.pair_daily_totals(spark, sf0001).collect():
        exact[r.day].add(r.user_id)
    days = sorted(exact)
    for rows in (jobs.range_distinct_shoppers(spark, sf0001).collect(), jobs.range_distinct_shoppers(spark, "unread", output=table).collect()):
        assert len(rows) == len(days) * (len(days) + 1) // 2
        for r in rows:
            users = set().union(*(exact[d] for d in days if r.first_day <= d <= r.last_day))
            assert r.shoppers >= 1 and abs(r.shoppers - len(users)) <= 0.05 * len(users)


def test_summaries_stay_close_with_many_users(spark):
    events = spark.range(400_000).select((F.col("id") % 4).cast("int").alias("day"), (F.col("id") % 300_001).alias("user_id"))
    for r in sketches.range_distinct_shoppers(sketches.daily_shoppers(events)).collect():
        want = events.where(F.col("day").between(r.first_day, r.last_day)).select("user_id").distinct().count()
        assert abs(r.shoppers - want) <= 0.03 * want


def test_a_busy_user_is_split_without_losing_a_couple(spark):
    random.seed(6)
    touches = [(u, p, n) for u, n in ((1, 90), (2, 90), (3, 5), (4, 40)) for p in random.sample(range(100), n)]
    found = suggestions.touched_together(spark.createDataFrame(touches, "user_id long, product_id long, touched long"), block=20)
    own = defaultdict(set)
    for u, p, _ in touches:
        own[p].add(u)
    want = [(p, q, len(own[p] & own[q])) for p in own for q in own if p != q and len(own[p] & own[q]) >= 2]
    assert_same_rows(found.collect(), want)


def test_suggestions_are_whole_when_busy_accounts_are_compared_by_kind(spark):
    random.seed(7)
    sizes = [70, 60, 45, 30] + [random.randint(1, 9) for _ in range(60)]
    own = {u: set(random.sample(range(100), n)) for u, n in enumerate(sizes)}
    actions = spark.createDataFrame([(u, p, 100, 1) for u, ps in own.items() for p in ps] + [(5, 99, 103, 4)],
                                    "user_id long, product_id long, day int, utype int")
    products = spark.createDataFrame([(p,) for p in range(100) if p % 7], "product_id long")
    users = defaultdict(set)
    for u, ps in own.items():
        for p in ps:
            users[p].add(u)
    want = []
    for u, ps in own.items():
        scores = {q: max((len(users[p] & users[q]) / len(users[p] | users[q]) for p in ps if len(users[p] & users[q]) >= 2), default=0)
                  for q in list(users) if q % 7 and q not in ps}
        best = sorted((-score, -len(users[q]), q) for q, score in scores.items() if score)[:4]
        want += [(u, q, i, -score, int((u, q) == (5, 99))) for i, (score, _, q) in enumerate(best, 1)]
    for most_busy in (0, 1, 4):
        found = suggestions.suggested_products(actions, products, 101, 4, block=3, most_busy=most_busy, many=20)
        assert_same_rows(found.collect(), want)


def test_draws_of_two_cutoffs_are_independent(spark):
    pairs = spark.range(40_000).select(F.col("id").alias("user_id"), F.lit(7).alias("product_id"), F.lit(0).alias("label"))
    drawn = [{r.user_id for r in sampling.rebalance(pairs.withColumn("cutoff", F.lit(c)), 0.05, seed=2).collect()} for c in (96, 101)]
    assert all(1700 < len(d) < 2200 for d in drawn)
    assert len(drawn[0] & drawn[1]) < 160  # about 95 by chance


def test_cast_columns_checks_text_when_strict(spark):
    good = spark.createDataFrame([("1", "2.5", "x"), (None, None, None)], "a string, b string, c string")
    types = {"a": "int", "b": "double"}
    for strict in (True, False):
        out = cast_columns(good, types, strict)
        assert out.dtypes == [("a", "int"), ("b", "double"), ("c", "string")]
        assert sorted(map(tuple, out.collect()), key=str) == [(1, 2.5, "x"), (None, None, None)]
    bad = spark.createDataFrame([("one", "2.5", "x")], "a string, b string, c string")
    assert [tuple(r) for r in cast_columns(bad, types, strict=False).collect()] == [(None, 2.5, "x")]
    with pytest.raises(PySparkException, match="malformed a"):
        cast_columns(bad, types).collect()


def test_sliding_counts_depend_on_no_other_cutoff(spark, sf0001):
    daily = jobs.pair_daily_totals(spark, sf0001)
    many = features.sliding_recency(daily, 81, 101)
    for cutoff in (81, 90, 101):
        assert_same_rows(features.sliding_recency(daily, cutoff, cutoff).collect(), many.where(F.col("cutoff") == cutoff).collect())
