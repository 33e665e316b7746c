"""Jobs over a folder of raw tables.

Every job takes the session and the folder holding ``<table>.parquet`` (or
explicit paths), plus its parameters, and returns a DataFrame.  Jobs that
produce a dataset write it (to ``output``, or to a fresh folder under the
session's shared checkpoint folder) and return it read back from storage, so
the caller holds a short lineage over stored files.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartcast.config import DEFAULT_CONFIG, PAIR
from cartcast.operators import (cleaning, datasets, evaluation, features, journeys, model, profiling, sampling,
                                screening, sketches, suggestions)
from cartcast.schemas import PROFILED_TABLES
from cartcast.session import run_dir
from cartcast.sources.sinks import read_dataset, read_submission, tasks_for_counter_rows, write_dataset, write_submission
from cartcast.sources.tables import RawTables, TablesOnDemand, load_raw_tables, publish_views
from cartcast.streaming.jobs import shopper_summaries

CFG = DEFAULT_CONFIG
FIT_CUTOFF = 96
FORECAST_CUTOFF = 106


def _raw(spark: SparkSession, source_dir: str | RawTables | TablesOnDemand) -> RawTables | TablesOnDemand:
    """Jobs take a folder of Parquet tables, or tables loaded from text or the catalog."""
    return load_raw_tables(spark, source_dir) if isinstance(source_dir, str) else source_dir


def _events(spark: SparkSession, source_dir: str, days: tuple[int, int] | None = None) -> DataFrame:
    return cleaning.clean_actions(_raw(spark, source_dir).action_log, CFG, days=days)


def _feature_days(cutoff: int, labelled: bool = False) -> tuple[int, int]:
    return cutoff - CFG.lookback, cutoff + (CFG.horizon if labelled else 0)


def _out(spark: SparkSession, output: str | None, name: str) -> str:
    return output or run_dir(spark, name)


# ---------------------------------------------------------------- cleaning
def clean_actions(spark: SparkSession, source_dir: str, output: str | None = None,
                  even_files: bool = False) -> DataFrame:
    """Writes the clean target-category log partitioned by day and returns it.

    By default each task writes the days it holds, which suits a log that
    arrives roughly in time order.  ``even_files`` first range-partitions the
    rows by (day, position of the row in the scan): each file then holds rows
    of one day and files are of even size, at the cost of one shuffle of the
    log.  The position is unique per row, so even a pair or a group of copies
    holding a large share of a day is spread over several files.
    """
    path = _out(spark, output, "clean_actions")
    events = _events(spark, source_dir)
    if even_files:
        events = (events.withColumn("_position", F.monotonically_increasing_id())
                  .repartitionByRange("day", "_position").drop("_position"))
    write_dataset(events, path, partition_by=["day"])
    return read_dataset(spark, path, events.schema).select(*cleaning.CLEAN_ACTION_COLUMNS)


def clean_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shopper profiles with a known age: age bucket, sex and age flags, level and registration date."""
    return cleaning.clean_users(_raw(spark, source_dir).shoppers)


def clean_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """The candidate catalogue typed: integer attributes and brand, key renamed to product_id."""
    return cleaning.clean_products(_raw(spark, source_dir).catalogue)


def clean_comments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Review snapshots typed: snapshot date, review band, bad-review flag and share."""
    return cleaning.clean_comments(_raw(spark, source_dir).review_snapshots)


def encode_action_types(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean target-category events with the action type as six 0/1 columns."""
    return cleaning.encode_action_types(_events(spark, source_dir))


def restrict_to_catalogue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean target-category events of candidate products only."""
    raw = _raw(spark, source_dir)
    return cleaning.restrict_to_catalogue(cleaning.clean_actions(raw.action_log, CFG), cleaning.clean_products(raw.catalogue))


def duplicate_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Log rows delivered more than once, with their number of copies."""
    return profiling.duplicate_events(_raw(spark, source_dir).action_log)


def null_profile_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shopper rows whose age is the text NULL: the profiles cleaning drops."""
    return cleaning.sentinel_rows(_raw(spark, source_dir).shoppers, "age")


def preview_clean_actions(spark: SparkSession, source_dir: str, n: int = 20) -> DataFrame:
    """The first n clean events in a fixed order, numbered from 1."""
    order = ["user_id", "product_id", "time", "utype", "model_id"]
    return profiling.preview(_events(spark, source_dir), order, n)


# ---------------------------------------------------------------- features
def comment_summary(spark: SparkSession, source_dir: str, as_of: str | None = None) -> DataFrame:
    """Per product: summed review band and bad-review flag, mean bad-review share."""
    return features.comment_summary(cleaning.clean_comments(_raw(spark, source_dir).review_snapshots), as_of)


def pair_totals(spark: SparkSession, source_dir: str, cutoff: int = CFG.cutoff, lookback: int = CFG.lookback) -> DataFrame:
    """Per pair, the count of each action type over the feature window ending at the cutoff."""
    return features.pair_totals(_events(spark, source_dir, (cutoff - lookback, cutoff)), cutoff, lookback, CFG)


def pair_daily_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per pair and day, the count of each action type over the whole log."""
    return features.pair_daily_totals(_events(spark, source_dir), CFG)


def first_attributes(spark: SparkSession, source_dir: str, cutoff: int = CFG.cutoff, lookback: int = CFG.lookback) -> DataFrame:
    """Per pair active in the window: its earliest module code, category and brand."""
    return features.first_attributes(_events(spark, source_dir, (cutoff - lookback, cutoff)), cutoff, lookback, CFG)


def purchase_labels(spark: SparkSession, source_dir: str, cutoff: int = CFG.cutoff, horizon: int = CFG.horizon) -> DataFrame:
    """Pairs that ordered in the horizon after the cutoff, labelled 1."""
    return features.purchase_labels(_events(spark, source_dir, (cutoff + 1, cutoff + horizon)), cutoff, horizon, CFG)


def lag_day_counts(spark: SparkSession, source_dir: str, cutoff: int = CFG.cutoff) -> DataFrame:
    """Per active pair, each action type on the cutoff day and the two days before."""
    return features.lag_day_counts(_events(spark, source_dir, _feature_days(cutoff)), cutoff, CFG)


def trailing_counts(spark: SparkSession, source_dir: str, cutoff: int = CFG.cutoff) -> DataFrame:
    """Per active pair, each action type over the trailing spans ending at the cutoff."""
    return features.trailing_counts(_events(spark, source_dir, _feature_days(cutoff)), cutoff, CFG)


def recency_features(spark: SparkSession, source_dir: str, cutoff: int = CFG.cutoff) -> DataFrame:
    """Per active pair, all 54 recency counts at the cutoff."""
    return features.recency_features(_events(spark, source_dir, _feature_days(cutoff)), cutoff, CFG)


def labelled_recency_pairs(spark: SparkSession, source_dir: str, cutoff: int = CFG.cutoff) -> DataFrame:
    """Recency counts plus the purchase label, before any dimension join."""
    return features.labelled_recency_pairs(_events(spark, source_dir, _feature_days(cutoff, True)), cutoff, CFG)


def unseen_buyer_pairs(spark: SparkSession, source_dir: str, cutoff: int = CFG.cutoff) -> DataFrame:
    """Pairs that ordered after the cutoff without any activity in the feature window."""
    return features.unseen_buyer_pairs(_events(spark, source_dir, _feature_days(cutoff, True)), cutoff, CFG)


# ---------------------------------------------------------------- training sets
def _clean_log(spark: SparkSession, clean_log: str | None) -> DataFrame | None:
    return None if clean_log is None else read_dataset(spark, clean_log)


def build_wide_training_set(spark: SparkSession, source_dir: str, cutoff: int = CFG.cutoff,
                            clean_log: str | None = None, exclude: Iterable[int] = (),
                            as_of: str | None = None) -> DataFrame:
    """The wide labelled set as a lazy plan (not written)."""
    return datasets.wide_training_set(_raw(spark, source_dir), cutoff, config=CFG, exclude=exclude, as_of=as_of,
                                      clean_log=_clean_log(spark, clean_log))


def wide_training_set(spark: SparkSession, source_dir: str, cutoff: int = CFG.cutoff,
                      output: str | None = None, clean_log: str | None = None, exclude: Iterable[int] = (),
                      as_of: str | None = None) -> DataFrame:
    """Writes the wide labelled training set at the cutoff and returns it.

    ``clean_log`` names a stored day-partitioned clean log to read events from
    (only the window's days are scanned) instead of parsing the raw log.  Users in
    ``exclude`` get no rows, and reviews dated after ``as_of`` do not count.
    """
    path = _out(spark, output, f"wide_training_set_{cutoff}")
    with tasks_for_counter_rows(spark):
        write_dataset(build_wide_training_set(spark, source_dir, cutoff, clean_log, exclude, as_of), path)
    return read_dataset(spark, path)


def basic_training_set(spark: SparkSession, source_dir: str, cutoff: int = CFG.cutoff,
                       output: str | None = None, clean_log: str | None = None, exclude: Iterable[int] = (),
                       as_of: str | None = None) -> DataFrame:
    """Writes the basic labelled training set at the cutoff and returns it."""
    path = _out(spark, output, f"basic_training_set_{cutoff}")
    built = datasets.basic_training_set(_raw(spark, source_dir), cutoff, config=CFG, exclude=exclude, as_of=as_of,
                                        clean_log=_clean_log(spark, clean_log))
    write_dataset(built, path)
    return read_dataset(spark, path)


def forecast_feature_set(spark: SparkSession, source_dir: str, cutoff: int = FORECAST_CUTOFF,
                         output: str | None = None, clean_log: str | None = None) -> DataFrame:
    """Writes the unlabelled wide set at the forecast cutoff (the last log day) and returns it."""
    path = _out(spark, output, f"forecast_feature_set_{cutoff}")
    built = datasets.wide_training_set(_raw(spark, source_dir), cutoff, labelled=False, config=CFG,
                                       clean_log=_clean_log(spark, clean_log))
    write_dataset(built, path)
    return read_dataset(spark, path)


def out_of_time_split(spark: SparkSession, source_dir: str, fit_cutoff: int = FIT_CUTOFF,
                      eval_cutoff: int = CFG.cutoff, output: str | None = None,
                      clean_log: str | None = None) -> DataFrame:
    """Writes one Parquet table per cutoff (``output/cutoff=<c>``) and returns their union."""
    datasets.check_out_of_time(fit_cutoff, eval_cutoff, CFG)
    path = _out(spark, output, "out_of_time_split")
    both = datasets.out_of_time_split(_raw(spark, source_dir), fit_cutoff, eval_cutoff, CFG,
                                      clean_log=_clean_log(spark, clean_log))
    with tasks_for_counter_rows(spark):
        write_dataset(both, path, partition_by=["cutoff"])
    stored = read_dataset(spark, path, both.schema)
    return stored.select("cutoff", *[c for c in stored.columns if c != "cutoff"])


def every_cutoff_training_sets(spark: SparkSession, source_dir: str, first_cutoff: int = 81, last_cutoff: int = CFG.cutoff,
                               output: str | None = None, clean_log: str | None = None) -> DataFrame:
    """Writes the wide training sets of all cutoffs in a range (``output/cutoff=<c>``) and returns them.

    One cutoff's label window holds few orders; a model that learns from many sees more buyers.
    """
    path = _out(spark, output, "every_cutoff_training_sets")
    sets = datasets.every_cutoff_sets(_raw(spark, source_dir), first_cutoff, last_cutoff, CFG, _clean_log(spark, clean_log))
    with tasks_for_counter_rows(spark):
        write_dataset(sets, path, partition_by=["cutoff"])
    return read_dataset(spark, path, sets.schema).select(*sets.columns)


def _stored_wide_set(spark: SparkSession, source_dir: str, training_set: str | None, cutoff: int = CFG.cutoff) -> DataFrame:
    if training_set is not None:
        return read_dataset(spark, training_set)
    return wide_training_set(spark, source_dir, cutoff)


def training_set_audit(spark: SparkSession, source_dir: str, training_set: str | None = None) -> DataFrame:
    """Null count of every column and the label balance of a stored wide training set."""
    return profiling.training_set_audit(_stored_wide_set(spark, source_dir, training_set))


def label_balance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Positives, negatives and positive share of the wide training set."""
    return profiling.label_balance(build_wide_training_set(spark, source_dir))


def null_rows_in_training_set(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per null cell of the wide training set, tagged by column."""
    return profiling.null_rows(build_wide_training_set(spark, source_dir), PAIR)


def publish_clean_views(spark: SparkSession, source_dir: str, cutoff: int = CFG.cutoff) -> list[str]:
    """Registers the clean tables and the derived relations at a cutoff as temp views for ad-hoc SQL.

    Views are lazy: each SQL query over them plans from the raw scans, with the
    same pushdown and pruning as the jobs.
    """
    raw = _raw(spark, source_dir)
    events = cleaning.clean_actions(raw.action_log, CFG)
    comments = cleaning.clean_comments(raw.review_snapshots)
    views = {
        "clean_actions": events,
        "clean_users": cleaning.clean_users(raw.shoppers),
        "clean_products": cleaning.clean_products(raw.catalogue),
        "clean_comments": comments,
        "comment_summary": features.comment_summary(comments),
        "pair_daily_totals": features.pair_daily_totals(events, CFG),
        "recency_features": features.recency_features(events, cutoff, CFG),
        "purchase_labels": features.purchase_labels(events, cutoff, CFG.horizon, CFG),
        "wide_training_set": datasets.wide_training_set(raw, cutoff, config=CFG),
        "basic_training_set": datasets.basic_training_set(raw, cutoff, config=CFG),
    }
    return publish_views(views)


# ---------------------------------------------------------------- profiling
def _profiled(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    raw = _raw(spark, source_dir)
    return {name: getattr(raw, name) for name in PROFILED_TABLES}


def row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row count of each raw table."""
    return profiling.row_counts(_profiled(spark, source_dir))


def value_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Frequency of every raw value of the coded columns of the raw tables."""
    return profiling.raw_value_counts(_profiled(spark, source_dir))


def profile_raw_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """The raw-table profile: sizes, value counts, join coverage and candidate events."""
    return profiling.profile_report(_profiled(spark, source_dir))


def join_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Matched and orphan rows of the log against profiles and of reviews against the catalogue."""
    return profiling.standard_join_coverage(_profiled(spark, source_dir))


def matched_action_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Log events of any category whose product is a candidate."""
    raw = _raw(spark, source_dir)
    return profiling.matched_action_count(raw.action_log, raw.catalogue)


def top_model_ids(spark: SparkSession, source_dir: str, k: int = 20) -> DataFrame:
    """The k commonest module codes of the log, blank included."""
    return profiling.ranked_value_counts(_raw(spark, source_dir).action_log, "model_id", k, ascending=False)


def rarest_bad_comment_rates(spark: SparkSession, source_dir: str, k: int = 20) -> DataFrame:
    """The k least frequent bad-review share texts."""
    return profiling.ranked_value_counts(_raw(spark, source_dir).review_snapshots, "bad_comment_rate", k, ascending=True)


def daily_activity(spark: SparkSession, source_dir: str, utype: int | None = None) -> DataFrame:
    """Target-category events per day, overall or of one action type."""
    return profiling.daily_activity(_events(spark, source_dir), utype)


def daily_type_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per day, the count of each action type."""
    return profiling.daily_type_matrix(_events(spark, source_dir), CFG)


def activity_series(spark: SparkSession, source_dir: str, start: int = 31, end: int = 106) -> DataFrame:
    """Per day in a range: the total and one series per action type."""
    days = (start, end) if start <= end else None
    events = _events(spark, source_dir, days)
    return profiling.activity_series(events, start, end, CFG)


def approx_daily_distinct_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct active users per day."""
    return sketches.approx_daily_distinct_users(_events(spark, source_dir))


def approx_top_products(spark: SparkSession, source_dir: str, k: int = 20) -> DataFrame:
    """The k products with the most events."""
    return sketches.top_products(_events(spark, source_dir), k)


def events_per_pair_quantiles(spark: SparkSession, source_dir: str, cutoff: int = CFG.cutoff) -> DataFrame:
    """Approximate quantiles and the exact maximum of events per pair in the window."""
    return sketches.events_per_pair_quantiles(_events(spark, source_dir, _feature_days(cutoff)))


def conversion_by_attribute(spark: SparkSession, source_dir: str) -> DataFrame:
    """How often interest turns into a cart add and an order, by kind of shopper and product."""
    raw = _raw(spark, source_dir)
    return journeys.conversion_by_attribute(_events(spark, raw), cleaning.clean_users(raw.shoppers),
                                            cleaning.clean_products(raw.catalogue), CFG)


def browsing_sessions(spark: SparkSession, source_dir: str, gap_minutes: int = 30) -> DataFrame:
    """Visits: runs of a shopper's events, of every category, without a longer pause than ``gap_minutes``."""
    return journeys.browsing_sessions(cleaning.typed_actions(_raw(spark, source_dir).action_log, CFG), gap_minutes, CFG)


def daily_purchase_funnel(spark: SparkSession, source_dir: str, cart_hours: int = 24, order_hours: int = 120) -> DataFrame:
    """Per day: pairs browsed, then added to the cart in time, then ordered in time without a removal between."""
    return journeys.daily_purchase_funnel(_events(spark, source_dir), cart_hours, order_hours, CFG)


def cart_to_order_wait(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many days pass from cart add to order, with carts still open at the log's end as unfinished."""
    return journeys.cart_to_order_wait(_events(spark, source_dir), CFG)


def pair_context_features(spark: SparkSession, source_dir: str, cutoff: int = CFG.cutoff) -> DataFrame:
    """Each active pair among what else the shopper looks at and how others take to the product."""
    products = cleaning.clean_products(_raw(spark, source_dir).catalogue)
    return journeys.pair_context_features(_events(spark, source_dir, _feature_days(cutoff, True)), products, cutoff, CFG)


def suggested_products(spark: SparkSession, source_dir: str, cutoff: int = CFG.cutoff, k: int = 10) -> DataFrame:
    """Candidates that a shopper has not touched but similar shoppers have, and whether the shopper then orders them."""
    products = cleaning.clean_products(_raw(spark, source_dir).catalogue)
    events = _events(spark, source_dir, _feature_days(cutoff, True))
    return suggestions.suggested_products(events, products, cutoff, k, CFG)


def range_distinct_shoppers(spark: SparkSession, source_dir: str, output: str | None = None) -> DataFrame:
    """Distinct shoppers of every range of days, from one stored summary per day.

    ``output`` may hold summaries already, such as those that ``stream-daily-shoppers`` keeps
    up to date; then the log is not read.
    """
    table = shopper_summaries(spark, output or f"{run_dir(spark, 'daily_shoppers')}/table")
    table.create()
    if table.read().isEmpty():
        table.write(sketches.daily_shoppers(_events(spark, source_dir)), 0)
    return sketches.range_distinct_shoppers(table.read())


def order_journeys(spark: SparkSession, source_dir: str) -> DataFrame:
    """What preceded each order: first contact, last cart add, activity and the reviews then visible."""
    raw = _raw(spark, source_dir)
    return journeys.order_journeys(_events(spark, raw), cleaning.clean_comments(raw.review_snapshots), CFG)


# ---------------------------------------------------------------- sampling and models
def sample_negatives(spark: SparkSession, source_dir: str, fraction: float = 0.01, seed: int = 2,
                     with_replacement: bool = True) -> DataFrame:
    """A seeded sample of the wide set's negative rows."""
    return sampling.sample_negatives(build_wide_training_set(spark, source_dir), fraction, seed, with_replacement)


def rebalance(spark: SparkSession, source_dir: str, fraction: float = 0.01, seed: int = 2) -> DataFrame:
    """Every positive of the wide set plus a seeded sample of its negatives."""
    return sampling.rebalance(build_wide_training_set(spark, source_dir), fraction, seed)


def assemble_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """The wide set's 72 features as one list of doubles per pair."""
    return model.assemble_features(build_wide_training_set(spark, source_dir))


def _wide_sets(spark: SparkSession, source_dir: str, *cutoffs: int) -> dict[int, DataFrame]:
    """Wide sets at several cutoffs from one pass over the log, each read back from its own part of the table.

    They keep their ``cutoff``, so that a pair in several sets is sampled independently in each.
    """
    path = run_dir(spark, "wide_sets")
    sets = datasets.wide_sets(_raw(spark, source_dir), sorted(set(cutoffs)), CFG)
    with tasks_for_counter_rows(spark):
        write_dataset(sets, path, partition_by=["cutoff"])
    stored = read_dataset(spark, path, sets.schema)
    return {c: stored.where(F.col("cutoff") == c) for c in cutoffs}


def _split_sets(spark: SparkSession, source_dir: str, first: int, second: int) -> tuple[DataFrame, DataFrame]:
    datasets.check_out_of_time(first, second, CFG)
    sets = _wide_sets(spark, source_dir, first, second)
    return sets[first], sets[second]


def feature_screening(spark: SparkSession, source_dir: str, fit_cutoff: int = FIT_CUTOFF,
                      eval_cutoff: int = CFG.cutoff) -> DataFrame:
    """How well each feature alone separates buyers at two cutoffs, and how far it drifts between them."""
    return screening.feature_screening(dict(zip((fit_cutoff, eval_cutoff),
                                                _split_sets(spark, source_dir, fit_cutoff, eval_cutoff), strict=True)))


def _fit(fit_set: DataFrame, fraction: float, seed: int) -> model.PurchaseModel:
    rows = sampling.rebalance(fit_set, fraction, seed).checkpoint(eager=True)
    return model.train_classifier(rows, checkpoint=False)


def _fitted_wide_model(spark: SparkSession, source_dir: str, cutoff: int, fraction: float, seed: int):
    return _fit(wide_training_set(spark, source_dir, cutoff), fraction, seed)


def train_classifier(spark: SparkSession, source_dir: str, cutoff: int = FIT_CUTOFF,
                     fraction: float = 0.01, seed: int = 2) -> DataFrame:
    """Fits the trees on the rebalanced wide set and returns the importance of each feature."""
    return model.feature_importances(_fitted_wide_model(spark, source_dir, cutoff, fraction, seed), spark)


def score_pairs(spark: SparkSession, source_dir: str, fit_cutoff: int = FIT_CUTOFF, eval_cutoff: int = CFG.cutoff,
                fraction: float = 0.01, seed: int = 2) -> DataFrame:
    """Scores the evaluation-cutoff set with trees fitted on the rebalanced fitting-cutoff set."""
    fit_set, eval_set = _split_sets(spark, source_dir, fit_cutoff, eval_cutoff)
    return model.score_pairs(_fit(fit_set, fraction, seed), eval_set)


def in_sample_experiment(spark: SparkSession, source_dir: str, training_set: str | None = None,
                         fraction: float = 0.01, seed: int = 2) -> DataFrame:
    """Fits on the rebalanced basic set and reports recall on the same rows."""
    basic = read_dataset(spark, training_set) if training_set else basic_training_set(spark, source_dir)
    return model.in_sample_experiment(basic, fraction, seed)


def out_of_time_experiment(spark: SparkSession, source_dir: str, fit_set: str | None = None,
                           eval_set: str | None = None, fraction: float = 0.01, seed: int = 2,
                           rebalance_eval: bool = True) -> DataFrame:
    """Fits on the rebalanced earlier set and reports recall on the rebalanced later set."""
    if fit_set is None or eval_set is None:
        sets = _split_sets(spark, source_dir, FIT_CUTOFF, CFG.cutoff)
    else:
        sets = read_dataset(spark, fit_set), read_dataset(spark, eval_set)
    return model.out_of_time_experiment(*sets, fraction, seed, rebalance_eval=rebalance_eval)


def forecast_submission(spark: SparkSession, source_dir: str, output: str | None = None, fit_cutoff: int = CFG.cutoff,
                        forecast_cutoff: int = FORECAST_CUTOFF, fraction: float = 0.01, seed: int = 2) -> DataFrame:
    """Fits at ``fit_cutoff``, scores the unlabelled set at ``forecast_cutoff`` and writes one pick per buyer as CSV.

    Both sets come from one pass over the log; the forecast set's label window
    lies after the log, so its label column is dropped before scoring.
    """
    path = _out(spark, output, "forecast_submission")
    sets = _split_sets(spark, source_dir, fit_cutoff, forecast_cutoff)
    write_submission(_forecast(spark, source_dir, *sets, fraction, seed), path)
    return read_submission(spark, path)


def _forecast(spark: SparkSession, source_dir: str, fit_set: DataFrame, forecast_set: DataFrame, fraction: float,
              seed: int) -> DataFrame:
    """One picked candidate product per predicted buyer."""
    scored = model.score_pairs(_fit(fit_set, fraction, seed), forecast_set.drop("label"))
    products = cleaning.clean_products(_raw(spark, source_dir).catalogue)
    picks = evaluation.best_product_per_user(model.predicted_purchases(scored), products, score="probability")
    return picks.select("user_id", F.col("product_id").alias("sku_id"))


def forecast_backtest(spark: SparkSession, source_dir: str, output: str | None = None,
                      cutoffs: Iterable[int] = (91, 96, 101), fraction: float = 0.01, seed: int = 2) -> DataFrame:
    """Replays the forecast at past cutoffs and scores each pick list against the orders that followed.

    The model for cutoff c is fitted at c minus the label horizon, so its labels end where the
    scored ones begin.  All sets come from one pass over the log.  Each pick list is written as
    CSV to ``output/cutoff=<c>``.
    """
    path, scores, cutoffs = _out(spark, output, "forecast_backtest"), [], list(cutoffs)
    sets = _wide_sets(spark, source_dir, *[c - CFG.horizon for c in cutoffs], *cutoffs)
    for cutoff in cutoffs:
        picks = f"{path}/cutoff={cutoff}"
        write_submission(_forecast(spark, source_dir, sets[cutoff - CFG.horizon], sets[cutoff], fraction, seed), picks)
        outcome = evaluation.pick_outcomes(read_submission(spark, picks), _truth(spark, source_dir, cutoff))
        scores.append(outcome.select(F.lit(cutoff).alias("cutoff"), "*"))
    return reduce(DataFrame.unionByName, scores)


def calibrated_probabilities(spark: SparkSession, source_dir: str, fit_cutoff: int = 91, calibration_cutoff: int = 96,
                             eval_cutoff: int = CFG.cutoff, fraction: float = 0.01, seed: int = 2) -> DataFrame:
    """Purchase probabilities corrected on a later cutoff, so that they add up to expected orders."""
    sets = _wide_sets(spark, source_dir, fit_cutoff, calibration_cutoff, eval_cutoff)
    fitted, path = _fit(sets[fit_cutoff], fraction, seed), run_dir(spark, "raw_probabilities")
    scored = reduce(DataFrame.unionByName, [
        model.score_pairs(fitted, sets[c]).select(F.lit(c).alias("cutoff"), *PAIR, F.col("probability").alias("raw"), "label")
        for c in (calibration_cutoff, eval_cutoff)])
    write_dataset(scored, path)
    stored = read_dataset(spark, path, scored.schema)
    found = model.calibrated(stored, stored.where(F.col("cutoff") == calibration_cutoff))
    return found.select("cutoff", *PAIR, "raw", "probability", "label")


def pick_list_length(spark: SparkSession, source_dir: str, fit_cutoff: int = FIT_CUTOFF, eval_cutoff: int = CFG.cutoff,
                     fraction: float = 0.01, seed: int = 2) -> DataFrame:
    """Scores every length of the ranked pick list, to find how many predicted buyers to submit.

    A probability above one half says little about the best length, since the trees are
    fitted on few of the users who do not buy.
    """
    raw = _raw(spark, source_dir)
    truth = _truth(spark, raw, eval_cutoff)
    picks = evaluation.ranked_picks(score_pairs(spark, raw, fit_cutoff, eval_cutoff, fraction, seed),
                                    cleaning.clean_products(raw.catalogue), truth)
    path = run_dir(spark, "ranked_picks")
    write_dataset(picks, path)
    return evaluation.hits_by_length(read_dataset(spark, path), truth.select("user_id").distinct().count())


# ---------------------------------------------------------------- evaluation
def _stand_in_score(wide: DataFrame) -> DataFrame:
    """Cart adds on the last four days (``t2_l_3``) as a fixed, checkable score."""
    position = CFG.action_types.index(CFG.cart_type)
    return wide.withColumn("score", F.col("t_l_3")[position])


def predicted_purchases(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairs the stand-in score marks as buyers, with their labels."""
    scored = _stand_in_score(build_wide_training_set(spark, source_dir))
    return model.predicted_purchases(scored, F.col("score") > 0).select(*PAIR, "label")


def best_product_per_user(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per user, the candidate product with the highest stand-in score."""
    scored = _stand_in_score(build_wide_training_set(spark, source_dir)).where(F.col("score") > 0)
    products = cleaning.clean_products(_raw(spark, source_dir).catalogue)
    return evaluation.best_product_per_user(scored, products, score="score")


def purchase_recall(spark: SparkSession, source_dir: str) -> DataFrame:
    """Recall and confusion counts of the stand-in prediction on the wide set."""
    scored = _stand_in_score(build_wide_training_set(spark, source_dir))
    return evaluation.purchase_recall(scored, F.col("score") > 0)


def _picks(spark: SparkSession, source_dir: str, picks: str | None) -> DataFrame:
    if picks is None:
        return _raw(spark, source_dir).submitted_picks
    return spark.read.parquet(picks) if picks.endswith(".parquet") else read_submission(spark, picks)


def validate_submission(spark: SparkSession, source_dir: str, picks: str | None = None) -> DataFrame:
    """Pick-list rows that break the rules: repeated users, products outside the catalogue."""
    return evaluation.validate_submission(_picks(spark, source_dir, picks), _raw(spark, source_dir).catalogue)


def _truth(spark: SparkSession, source_dir: str, cutoff: int) -> DataFrame:
    return purchase_labels(spark, source_dir, cutoff)


def submission_score(spark: SparkSession, source_dir: str, picks: str | None = None, cutoff: int = CFG.cutoff,
                     weights: tuple[float, float] = (0.5, 0.5), betas: tuple[float, float] = (1.0, 1.0)) -> DataFrame:
    """User- and pair-level precision, recall and F of a pick list, and their weighted sum."""
    return evaluation.submission_score(_picks(spark, source_dir, picks), _truth(spark, source_dir, cutoff), weights, betas)


def pick_list_confidence(spark: SparkSession, source_dir: str, revised: str | None = None, picks: str | None = None,
                         cutoff: int = CFG.cutoff, draws: int = 1000, seed: int = 2) -> DataFrame:
    """Whether the revised pick list really beats the submitted one: each measure with its range of chance."""
    raw = _raw(spark, source_dir)
    lists = {"submitted": _picks(spark, raw, picks),
             "revised": raw.revised_picks if revised is None else _picks(spark, raw, revised)}
    return evaluation.score_confidence(lists, _truth(spark, raw, cutoff), draws, seed)


def leaderboard_split(spark: SparkSession, source_dir: str, cutoff: int = CFG.cutoff, seed: int = 2) -> DataFrame:
    """The true buyers after the cutoff split into boards A and B by a seeded hash."""
    return evaluation.leaderboard_split(_truth(spark, source_dir, cutoff), seed)


def leaderboard_scores(spark: SparkSession, source_dir: str, picks: str | None = None, cutoff: int = CFG.cutoff,
                       seed: int = 2) -> DataFrame:
    """The pick list scored on each board."""
    return evaluation.leaderboard_scores(_picks(spark, source_dir, picks), _truth(spark, source_dir, cutoff), seed)
