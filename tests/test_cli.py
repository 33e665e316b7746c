"""Jobs run from the command line with their parameters and paths as arguments."""

from __future__ import annotations

import os

import pytest

from cartcast.plans import cli, jobs
from cartcast.sources import read_dataset
from cartcast.sources.sinks import read_submission
from tests.conftest import assert_same_rows


def test_wide_set_and_audit_from_the_command_line(spark, sf0001, scratch):
    out = os.path.join(scratch, "wide")
    cli.run(["wide-training-set", "--input", sf0001, "--output", out, "--cutoff", "101"], spark)
    wide = read_dataset(spark, out)
    assert wide.count() > 0 and wide.columns[-1] == "label"
    audit = os.path.join(scratch, "audit")
    cli.run(["training-set-audit", "--input", sf0001, "--training-set", out, "--output", audit], spark)
    assert read_dataset(spark, audit).where("check = 'nulls'").count() == len(wide.columns)


def test_split_refuses_overlapping_label_windows(spark, sf0001, scratch):
    with pytest.raises(ValueError):
        cli.run(["out-of-time-split", "--input", sf0001, "--output", os.path.join(scratch, "s"),
                 "--fit-cutoff", "99", "--eval-cutoff", "101"], spark)


def test_every_job_has_a_sub_command():
    parser = cli.build_parser()
    names = set(parser._subparsers._group_actions[0].choices)
    assert {"wide-training-set", "basic-training-set", "profile-raw-tables", "forecast-submission",
            "submission-score", "in-sample-experiment", "out-of-time-experiment", "ingest-actions"} <= names


def test_clean_log_with_even_files_has_the_same_rows(spark, sf0001, scratch):
    plain = jobs.clean_actions(spark, sf0001, output=os.path.join(scratch, "plain"))
    cli.run(["clean-actions", "--input", sf0001, "--output", os.path.join(scratch, "even"), "--even-files"], spark)
    even = read_dataset(spark, os.path.join(scratch, "even")).select(*plain.columns)
    assert_same_rows(even.collect(), plain.collect())


def test_every_public_job_has_a_sub_command():
    import inspect

    commands = {*cli.WRITERS.values(), *cli.STREAMS.values(), *cli.REPORTS.values()}
    # Jobs that return a result; the lazy wide-set plan is the writing job's building block.
    public = [f for name, f in vars(jobs).items()
              if inspect.isfunction(f) and not name.startswith("_") and f.__module__ == jobs.__name__
              and f.__annotations__.get("return") == "DataFrame"]
    missing = [f.__name__ for f in public if f not in commands and f.__name__ != "build_wide_training_set"]
    assert missing == []


def test_report_with_options(spark, sf0001, scratch):
    out = os.path.join(scratch, "daily")
    cli.run(["daily-activity", "--input", sf0001, "--utype", "4", "--output", out], spark)
    assert read_dataset(spark, out).columns == ["day", "events"]


def test_listed_users_and_later_reviews_stay_out(spark, sf0001, scratch):
    whole = jobs.wide_training_set(spark, sf0001)
    users = [r.user_id for r in whole.select("user_id").distinct().orderBy("user_id").limit(2).collect()]
    out = os.path.join(scratch, "wide")
    cli.run(["wide-training-set", "--input", sf0001, "--output", out, "--exclude", ",".join(map(str, users)),
             "--as-of", "1999-01-01"], spark)
    got = read_dataset(spark, out)
    assert got.where("comment_num != 0 or has_bad_comment != 0 or bad_comment_rate != 0").isEmpty()
    reviews = ["comment_num", "has_bad_comment", "bad_comment_rate"]
    assert_same_rows(got.drop(*reviews).collect(), whole.where(~whole.user_id.isin(users)).drop(*reviews).collect())


def test_score_command_takes_weights_and_coefficients(spark, sf0001, scratch):
    out = os.path.join(scratch, "score")
    cli.run(["submission-score", "--input", sf0001, "--weights", "1,0", "--betas", "2,1", "--output", out], spark)
    want = jobs.submission_score(spark, sf0001, weights=(1.0, 0.0), betas=(2.0, 1.0))
    assert_same_rows(read_dataset(spark, out).collect(), want.collect())


def test_backtest_writes_one_scored_pick_list_per_cutoff(spark, sf001, scratch):
    out = os.path.join(scratch, "backtest")
    rows = {r.cutoff: r for r in jobs.forecast_backtest(spark, sf001, output=out, cutoffs=(96, 101)).collect()}
    assert sorted(rows) == [96, 101]
    for cutoff, row in rows.items():
        picks = read_submission(spark, f"{out}/cutoff={cutoff}")
        bought = jobs.purchase_labels(spark, sf001, cutoff)
        assert row.picked_users == picks.count() == picks.select("user_id").distinct().count()
        assert row.buyers == bought.select("user_id").distinct().count()
        assert row.pair_hits == picks.join(bought.withColumnRenamed("product_id", "sku_id"), ["user_id", "sku_id"]).count()
        assert row.pair_hits <= row.user_hits <= min(row.buyers, row.picked_users)
