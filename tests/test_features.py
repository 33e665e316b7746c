"""Window edges, tie rules and properties of the pair features, against brute force."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from cartcast.config import DEFAULT_CONFIG as CFG
from cartcast.operators import cleaning, datasets, features
from cartcast.schemas import ACTION_LOG, REVIEW_SNAPSHOTS
from cartcast.sources import load_raw_tables
from tests.builders import event, raw_tables
from tests.conftest import assert_same_rows


def _clean(spark, rows):
    return cleaning.clean_actions(spark.createDataFrame(rows, ACTION_LOG))


def test_window_edges_at_cutoff_101(spark):
    rows = [event(1, 9, d, 1) for d in (50, 51, 86, 87, 91, 94, 96, 97, 98, 99, 100, 101, 101)]
    rows += [event(1, 9, 102, 4), event(1, 9, 102, 4)]
    rows += [event(2, 9, 101, 4)]
    rows += [event(3, 9, 103, 4)]
    rows += [event(4, 9, 60, 1), event(4, 9, 106, 4)]
    rows += [event(5, 9, 60, 1), event(5, 9, 107, 4)]
    rows += [event(6, 9, 50, 1)]
    out = {r.user_id: r for r in features.labelled_recency_pairs(_clean(spark, rows), 101).collect()}
    assert sorted(out) == [1, 2, 4, 5]
    u1 = out[1]
    assert (u1.t1_1, u1.t1_2, u1.t1_3) == (2, 1, 1)
    assert (u1.t1_l_3, u1.t1_l_5, u1.t1_l_7, u1.t1_l_10, u1.t1_l_14, u1.t1_l_50) == (5, 7, 8, 9, 10, 12)
    assert (u1.t4_l_50, u1.label) == (0, 1)
    assert (out[2].t4_1, out[2].label) == (1, 0)
    assert (out[4].t1_l_14, out[4].t1_l_50, out[4].label) == (0, 1, 1)
    assert out[5].label == 0
    labels = {(r.user_id, r.product_id) for r in features.purchase_labels(_clean(spark, rows), 101).collect()}
    assert labels == {(1, 9), (3, 9), (4, 9)}
    unseen = features.unseen_buyer_pairs(_clean(spark, rows), 101).collect()
    assert [(r.user_id, r.product_id) for r in unseen] == [(3, 9)]


def test_first_module_takes_earliest_event_and_smallest_code_on_ties(spark):
    rows = [event(1, 9, 80, 1, model="216", clock="10:00:00"), event(1, 9, 80, 1, model="0", clock="10:00:00"),
            event(1, 9, 70, 1, model="", clock="23:00:00"), event(2, 9, 90, 1, model="5"), event(2, 9, 95, 1, model="")]
    # Pair 1's earliest event (day 70) has a blank module code; its first two rows alone share one second.
    out = {r.user_id: r.model_id for r in features.first_attributes(_clean(spark, rows), 101).collect()}
    assert out == {1: -2, 2: 5}
    tie = {r.user_id: r.model_id for r in features.first_attributes(_clean(spark, rows[:2]), 101).collect()}
    assert tie == {1: 0}


def test_comment_summary_with_and_without_as_of(spark):
    raw = spark.createDataFrame([("2016-04-04", 7, "2", "0", "0.0"), ("2016-04-15", 7, "4", "1", "0.5")], REVIEW_SNAPSHOTS)
    comments = cleaning.clean_comments(raw)
    assert [tuple(r)[1:] for r in features.comment_summary(comments).collect()] == [(6, 1, 0.25)]
    assert [tuple(r)[1:] for r in features.comment_summary(comments, "2016-04-10").collect()] == [(2, 0, 0.0)]


def _brute_force(rows, cutoff):
    """Per pair: 54 recency counts and the label, computed by hand."""
    by_pair = defaultdict(list)
    for user, product, day_text, _m, utype, cate, _b in rows:
        if cate != "8":
            continue
        d = (dt.date.fromisoformat(day_text[:10]) - dt.date(2016, 1, 1)).days + 1
        by_pair[(int(user.split(".")[0]), product)].append((d, int(utype)))
    out = []
    for (u, p), evs in by_pair.items():
        if not any(cutoff - CFG.lookback <= d <= cutoff for d, _ in evs):
            continue
        counts = Counter()
        for d, k in evs:
            for j in CFG.lags:
                if d == cutoff - j + 1:
                    counts[f"t{k}_{j}"] += 1
            for n in CFG.spans:
                if cutoff - n <= d <= cutoff:
                    counts[f"t{k}_l_{n}"] += 1
        label = int(any(k == 4 and cutoff < d <= cutoff + CFG.horizon for d, k in evs))
        out.append((u, p, *[counts[c] for c in CFG.recency_columns()], label))
    return out


_events = st.lists(
    st.tuples(st.integers(1, 4), st.integers(1, 3), st.integers(31, 106), st.integers(1, 6), st.sampled_from(["8", "8", "5"])),
    min_size=1, max_size=40,
)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(_events, st.sampled_from([60, 96, 101]))
def test_recency_matches_brute_force_and_laws(spark, evs, cutoff):
    rows = [event(u, p, d, k, cate=c) for u, p, d, k, c in evs]
    got = features.labelled_recency_pairs(_clean(spark, rows), cutoff)
    assert_same_rows(got.collect(), _brute_force(rows, cutoff))
    for r in got.collect():
        for k in CFG.action_types:
            spans = [getattr(r, f"t{k}_l_{n}") for n in CFG.spans]
            assert spans == sorted(spans)
    totals = {(r.user_id, r.product_id): r for r in features.pair_totals(_clean(spark, rows), cutoff).collect()}
    for r in got.collect():
        for k in CFG.action_types:
            assert getattr(r, f"t{k}_l_50") == getattr(totals[(r.user_id, r.product_id)], f"utype_{k}")


def test_events_after_cutoff_never_change_features(spark):
    base = [event(1, 9, d, 1 + d % 6) for d in range(60, 102)]
    later = base + [event(1, 9, d, 2) for d in range(102, 107)] + [event(2, 9, 104, 4)]
    a = features.recency_features(_clean(spark, base), 101).collect()
    b = features.recency_features(_clean(spark, later), 101).collect()
    assert_same_rows(a, b)


def test_results_do_not_depend_on_partitioning(spark, sf0001):
    raw = load_raw_tables(spark, sf0001)
    one = datasets.wide_training_set(raw.replaced(action_log=raw.action_log.coalesce(1)))
    many = datasets.wide_training_set(raw.replaced(action_log=raw.action_log.repartition(7)))
    assert_same_rows(one.collect(), many.collect())


def test_basic_and_wide_sets_agree_on_window_counts(spark):
    rows = [event(1, 9, d, 1 + d % 6, model=str(d % 3)) for d in range(40, 107)]
    rows += [event(2, 8, 95, 2), event(2, 8, 103, 4)]
    raw = raw_tables(spark, rows)
    wide = {(r.user_id, r.product_id): r for r in datasets.wide_training_set(raw).collect()}
    basic = {(r.user_id, r.product_id): r for r in datasets.basic_training_set(raw).collect()}
    assert wide.keys() == basic.keys() == {(1, 9), (2, 8)}
    for key, b in basic.items():
        assert [getattr(b, f"utype_{k}") for k in CFG.action_types] == list(wide[key].t_l_50)
        assert b.label == wide[key].label
    assert basic[(2, 8)].label == 1
