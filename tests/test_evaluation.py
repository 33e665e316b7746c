"""Scores and checks against brute-force computations on small pick lists."""

from __future__ import annotations

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from cartcast.operators import evaluation


def _brute_score(picks, truth, beta=1.0, w=(0.5, 0.5)):
    picks, truth = set(picks), set(truth)
    pu = {u for u, _ in picks}
    bu = {u for u, _ in truth}

    def ratio(a, b):
        return None if b == 0 else a / b

    def f(p, r):
        if p is None or r is None:
            return None
        if p == 0 and r == 0:
            return 0.0
        return (1 + beta**2) * p * r / (beta**2 * p + r)

    prec_u, rec_u = ratio(len(pu & bu), len(pu)), ratio(len(pu & bu), len(bu))
    hits = picks & truth
    prec_p, rec_p = ratio(len(hits), len(picks)), ratio(len({u for u, _ in hits}), len(bu))
    fu, fp = f(prec_u, rec_u), f(prec_p, rec_p)
    score = None if fu is None or fp is None else w[0] * fu + w[1] * fp
    return (prec_u, rec_u, fu, prec_p, rec_p, fp, score)


def _close(a, b):
    return (a is None and b is None) or (a is not None and b is not None and math.isclose(a, b, abs_tol=1e-12))


_pairs = st.lists(st.tuples(st.integers(1, 6), st.integers(1, 4)), max_size=12)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(_pairs, _pairs)
def test_submission_score_matches_brute_force(spark, picks, truth):
    p = spark.createDataFrame(picks, "user_id bigint, sku_id bigint")
    t = spark.createDataFrame(truth, "user_id bigint, product_id bigint")
    got = tuple(evaluation.submission_score(p, t).collect()[0])
    want = _brute_score(picks, truth)
    assert all(_close(a, b) for a, b in zip(got, want)), (got, want)


def test_validate_submission_flags_repeats_and_non_candidates(spark):
    picks = spark.createDataFrame([(1, 10), (1, 10), (2, 11), (2, 99), (3, 10), (4, 99)], "user_id bigint, sku_id bigint")
    catalogue = spark.createDataFrame([(10,), (11,)], "sku_id bigint")
    got = sorted(tuple(r) for r in evaluation.validate_submission(picks, catalogue).collect())
    assert got == [(1, 10, "repeated_user", 2), (2, 11, "repeated_user", 1), (2, 99, "not_candidate", 1),
                   (2, 99, "repeated_user", 1), (4, 99, "not_candidate", 1)]


def test_best_product_per_user_breaks_ties_by_lowest_id(spark):
    scored = spark.createDataFrame([(1, 30, 2.0), (1, 20, 2.0), (1, 10, 1.0), (2, 5, 0.5), (2, 6, 0.7)],
                                   "user_id bigint, product_id bigint, score double")
    got = sorted(tuple(r) for r in evaluation.best_product_per_user(scored).collect())
    assert got == [(1, 20, 2.0), (2, 6, 0.7)]
    candidates = spark.createDataFrame([(10,), (5,)], "product_id bigint")
    got = sorted(tuple(r) for r in evaluation.best_product_per_user(scored, candidates).collect())
    assert got == [(1, 10, 1.0), (2, 5, 0.5)]


def test_recall_is_null_without_positives(spark):
    scored = spark.createDataFrame([(1, 1, 0, 1), (2, 1, 0, 0)], "user_id bigint, product_id bigint, label int, prediction int")
    r = evaluation.purchase_recall(scored).collect()[0]
    assert r.positives == 0 and r.recall is None and r.false_positives == 1 and r.error_rate == 0.5


def test_leaderboard_split_is_balanced_and_repeatable(spark):
    buyers = spark.createDataFrame([(u, 1) for u in range(4000)], "user_id bigint, product_id bigint")
    boards = evaluation.leaderboard_split(buyers, 2)
    a = boards.where("board = 'A'").count()
    n = 4000
    assert n / 2 - 3 * math.sqrt(n) / 2 - 1 <= a <= n / 2 + 3 * math.sqrt(n) / 2 + 1
    again = sorted(map(tuple, evaluation.leaderboard_split(buyers.repartition(5), 2).collect()))
    assert again == sorted(map(tuple, boards.collect()))


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(_pairs, _pairs)
def test_board_scores_match_brute_force(spark, picks, truth):
    p = spark.createDataFrame(picks, "user_id bigint, sku_id bigint")
    t = spark.createDataFrame(truth, "user_id bigint, product_id bigint")
    boards = {r.user_id: r.board for r in evaluation.leaderboard_split(t, 2).collect()}
    on_a = {u for u, b in boards.items() if b == "A"}
    got = {r.board: tuple(r)[1:] for r in evaluation.leaderboard_scores(p, t, 2).collect()}
    want_a = _brute_score(picks, [x for x in truth if x[0] in on_a])
    want_b = _brute_score([x for x in picks if x[0] not in on_a], [x for x in truth if x[0] not in on_a])
    assert all(_close(a, b) for a, b in zip(got["A"], want_a)), (got["A"], want_a)
    assert all(_close(a, b) for a, b in zip(got["B"], want_b)), (got["B"], want_b)
