"""Boosted trees learn a planted signal out of time; scoring and assembly keep their shape."""

from __future__ import annotations

import random

from cartcast.operators import datasets, model
from cartcast.operators.evaluation import purchase_recall
from tests.builders import event, raw_tables


def _planted(spark, pairs: int = 1200):
    """Background browsing for every pair; per cutoff a different 5% add to cart on the
    cutoff day and order two days later, and another 10% add to cart four days before
    the cutoff without ordering (made-up behaviour for the test)."""
    rng = random.Random(7)
    rows = []
    for u in range(1, pairs + 1):
        for _ in range(4):
            rows.append(event(u, 1000 + u % 37, rng.randint(40, 106), 1))
    users = list(range(1, pairs + 1))
    rng.shuffle(users)
    share = pairs // 20
    for cutoff, chosen, decoys in ((96, users[:share], users[2 * share:4 * share]),
                                   (101, users[share:2 * share], users[4 * share:6 * share])):
        for u in chosen:
            rows.append(event(u, 1000 + u % 37, cutoff, 2))
            rows.append(event(u, 1000 + u % 37, cutoff + 2, 4))
        for u in decoys:
            rows.append(event(u, 1000 + u % 37, cutoff - 4, 2))
    return raw_tables(spark, rows)


def test_planted_signal_is_learned_out_of_time(spark):
    raw = _planted(spark)
    fit_set = datasets.wide_training_set(raw, 96)
    eval_set = datasets.wide_training_set(raw, 101)
    result = model.out_of_time_experiment(fit_set, eval_set, fraction=0.2, seed=2).collect()[0]
    assert result.positives == result.true_positives + result.false_negatives
    assert result.recall is not None and result.recall > 0.9
    precision = result.true_positives / max(1, result.true_positives + result.false_positives)
    assert precision > 0.9


def test_scores_assembly_and_importances(spark):
    raw = _planted(spark, 400)
    wide = datasets.wide_training_set(raw, 101)
    assembled = model.assemble_features(wide)
    assert assembled.columns == ["user_id", "product_id", "features", "label"]
    assert all(len(r.features) == 72 for r in assembled.collect())
    fitted = model.train_classifier(wide, maxIter=2)
    scored = model.score_pairs(fitted, wide)
    assert scored.columns == ["user_id", "product_id", "probability", "prediction", "label"]
    assert scored.count() == wide.count()
    assert all(0.0 <= r.probability <= 1.0 and r.prediction == int(r.probability > 0.5) for r in scored.collect())
    assert purchase_recall(scored).collect()[0].positives == wide.where("label = 1").count()
    importances = model.feature_importances(fitted, spark).collect()
    assert len(importances) == 72 and importances[0].feature == "a1" and importances[-1].feature == "t6_l_50"


def test_forecast_submission_laws(spark, sf001, scratch):
    import os

    from cartcast.plans import jobs
    from cartcast.sources import load_raw_tables

    out = os.path.join(scratch, "picks")
    picks = jobs.forecast_submission(spark, sf001, output=out)
    rows = picks.collect()
    users = [r.user_id for r in rows]
    assert users and len(users) == len(set(users))
    candidates = {r.sku_id for r in load_raw_tables(spark, sf001).catalogue.collect()}
    assert all(r.sku_id in candidates for r in rows)
    forecast = {(r.user_id, r.product_id) for r in jobs.forecast_feature_set(spark, sf001).collect()}
    assert all((r.user_id, r.sku_id) in forecast for r in rows)
    with open(os.path.join(out, next(f for f in os.listdir(out) if f.endswith(".csv")))) as fh:
        assert fh.readline().strip() == "user_id,sku_id"


def test_out_of_time_recall_beats_predicting_no_purchase(spark, sf001):
    from cartcast.plans import jobs

    r = jobs.out_of_time_experiment(spark, sf001).collect()[0]
    assert r.positives == jobs.label_balance(spark, sf001).collect()[0].positives
    assert r.true_positives + r.false_negatives == r.positives
    assert r.recall > 0.0


def test_scoring_every_evaluation_row_keeps_all_negatives(spark):
    raw = _planted(spark, 600)
    fit_set, eval_set = datasets.wide_training_set(raw, 96), datasets.wide_training_set(raw, 101)
    r = model.out_of_time_experiment(fit_set, eval_set, fraction=0.2, rebalance_eval=False).collect()[0]
    assert r.false_positives + r.true_negatives == eval_set.where("label = 0").count()
    assert r.positives == eval_set.where("label = 1").count()
