"""Training-set builders: pair aggregates joined to product, review and user dimensions.

Plan shape for one cutoff: one scan of the log (category and time range pushed
to the reader), one pair aggregation (features and label together), then one
left join on ``product_id`` to a product dimension (catalogue attributes and
review measures) and an inner join on ``user_id``.  The pair table is shuffled
twice after its aggregation.  No side is forced into a broadcast: the
dimensions grow with the data, so adaptive execution picks a broadcast only
when a side's measured size is under the threshold, and splits skewed keys
(the hot product, the busy account) when it is not.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartcast.config import (
    DEFAULT_CONFIG,
    PAIR,
    PRODUCT_COLUMNS,
    REVIEW_COLUMNS,
    STATIC_COLUMNS,
    USER_FEATURE_COLUMNS,
    FeatureConfig,
)
from cartcast.operators.cleaning import (
    clean_actions,
    clean_comments,
    clean_products,
    clean_users,
    exclude_users,
)
from cartcast.operators.dealing import dealt
from cartcast.operators.features import (
    basic_aggregate,
    comment_summary,
    pair_daily_totals,
    recency_aggregate,
    sliding_recency,
)
from cartcast.sources.tables import RawTables

REVIEW_DEFAULTS = {"comment_num": 0, "has_bad_comment": 0, "bad_comment_rate": 0.0}


def attach_labels(features: DataFrame, labels: DataFrame) -> DataFrame:
    """Adds the label of each pair; pairs without a label row get 0."""
    joined = features.join(labels.select(*PAIR, "label"), PAIR, "left")
    return joined.withColumn("label", F.coalesce(F.col("label"), F.lit(0)).cast("int"))


def attach_products(df: DataFrame, products: DataFrame) -> DataFrame:
    """Adds ``a1, a2, a3, brand``; null when the product is not a candidate."""
    return df.join(products.select("product_id", *PRODUCT_COLUMNS), "product_id", "left")


def attach_users(df: DataFrame, users: DataFrame, how: str = "inner") -> DataFrame:
    """Adds sex flags, age flags and level; the inner join drops rows without a clean profile."""
    return df.join(users.select("user_id", *USER_FEATURE_COLUMNS), "user_id", how)


def attach_comments(df: DataFrame, summary: DataFrame) -> DataFrame:
    """Adds the three review measures, 0 for products without snapshots."""
    joined = df.join(summary.select("product_id", *REVIEW_COLUMNS), "product_id", "left")
    return joined.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in REVIEW_DEFAULTS.items()})


def product_dimension(products: DataFrame, summary: DataFrame) -> DataFrame:
    """One row per product known to the catalogue or to the review snapshots:
    ``product_id``, the catalogue attributes (null outside it) and the review measures."""
    return products.select("product_id", *PRODUCT_COLUMNS).join(
        summary.select("product_id", *REVIEW_COLUMNS), "product_id", "full"
    )


def _dimensions(raw: RawTables, as_of: str | None, strict: bool):
    products = clean_products(raw.catalogue, strict=strict)
    users = clean_users(raw.shoppers, strict=strict)
    summary = comment_summary(clean_comments(raw.review_snapshots, strict=strict), as_of=as_of)
    return products, users, summary


def _events(raw: RawTables, cutoffs: Sequence[int], config: FeatureConfig, labelled: bool, strict: bool,
            clean_log: DataFrame | None = None):
    """Events of the windows: parsed from the raw log, or read from a stored clean log.

    A clean log stored partitioned by ``day`` is read with partition pruning,
    so only the days of the windows are scanned and nothing is parsed again.
    """
    lo = min(cutoffs) - config.lookback
    hi = max(cutoffs) + (config.horizon if labelled else 0)
    if clean_log is not None:
        return clean_log.where(F.col("day").between(lo, hi))
    return clean_actions(raw.action_log, config, days=(lo, hi), strict=strict)


def _log_rows(raw: RawTables, clean_log: DataFrame | None) -> int:
    """The log's size, which Parquet files tell without being read."""
    return (raw.action_log if clean_log is None else clean_log).count()


def _join_dimensions(pairs: DataFrame, raw: RawTables, as_of: str | None, strict: bool,
                     exclude: Iterable[int]) -> DataFrame:
    """Pairs joined to one product dimension, then to users.

    Each join's output is shuffled on a different key by what follows it, so
    adaptive execution can split a skewed join partition (the hot product, the
    busy account) without adding a shuffle.  Two left joins on product_id in a
    row would share one shuffle, but then the first could not be split.
    """
    products, users, summary = _dimensions(raw, as_of, strict)
    joined = pairs.join(product_dimension(products, summary), "product_id", "left")
    joined = joined.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in REVIEW_DEFAULTS.items()})
    return exclude_users(attach_users(joined, users), exclude)


def _recency_lists(config: FeatureConfig) -> list:
    types = config.action_types
    lags = [F.array(*[F.col(f"t{k}_{j}") for k in types]).alias(f"t_{j}") for j in config.lags]
    spans = [F.array(*[F.col(f"t{k}_l_{n}") for k in types]).alias(f"t_l_{n}") for n in config.spans]
    return lags + spans


def wide_sets(raw: RawTables, cutoffs: Sequence[int], config: FeatureConfig = DEFAULT_CONFIG,
              labelled: bool = True, as_of: str | None = None, strict: bool = True,
              exclude: Iterable[int] = (), clean_log: DataFrame | None = None) -> DataFrame:
    """Wide sets at several cutoffs in one plan, tagged by ``cutoff``.

    ``clean_log`` (the output of ``clean_actions``) replaces the raw log as the event source.
    """
    events = _events(raw, cutoffs, config, labelled, strict, clean_log)
    rows = _log_rows(raw, clean_log) if len(cutoffs) > 1 else 0
    pairs = recency_aggregate(events, cutoffs, config, labelled=labelled, log_rows=rows)
    joined = _join_dimensions(pairs, raw, as_of, strict, exclude)
    tail = ["label"] if labelled else []
    return joined.select("cutoff", *PAIR, *STATIC_COLUMNS, *_recency_lists(config), *tail)


def wide_training_set(raw: RawTables, cutoff: int = DEFAULT_CONFIG.cutoff, labelled: bool = True,
                      config: FeatureConfig = DEFAULT_CONFIG, as_of: str | None = None,
                      strict: bool = True, exclude: Iterable[int] = (),
                      clean_log: DataFrame | None = None) -> DataFrame:
    """The 75-column set (72 features) at one cutoff; ``labelled=False`` omits the label for forecasting."""
    return wide_sets(raw, [cutoff], config, labelled, as_of, strict, exclude, clean_log).drop("cutoff")


def every_cutoff_sets(raw: RawTables, first: int, last: int, config: FeatureConfig = DEFAULT_CONFIG,
                      clean_log: DataFrame | None = None) -> DataFrame:
    """The wide labelled sets at all cutoffs from ``first`` to ``last``, tagged by ``cutoff``."""
    if first > last:
        raise ValueError(f"the first cutoff {first} lies after the last, {last}")
    events = _events(raw, [first, last], config, True, True, clean_log)
    # The days laid out for each pair stay in its task.
    daily = pair_daily_totals(dealt(events, *PAIR, log_rows=_log_rows(raw, clean_log)), config)
    joined = _join_dimensions(sliding_recency(daily, first, last, config), raw, None, True, ())
    return joined.select("cutoff", *PAIR, *STATIC_COLUMNS, *config.recency_list_columns(), "label")


def basic_training_set(raw: RawTables, cutoff: int = DEFAULT_CONFIG.cutoff, labelled: bool = True,
                       config: FeatureConfig = DEFAULT_CONFIG, as_of: str | None = None,
                       strict: bool = True, exclude: Iterable[int] = (),
                       clean_log: DataFrame | None = None) -> DataFrame:
    """The 28-column set (25 features): module code, six window counts, static columns, label."""
    events = _events(raw, [cutoff], config, labelled, strict, clean_log)
    pairs = basic_aggregate(events, [cutoff], config, labelled=labelled)
    joined = _join_dimensions(pairs, raw, as_of, strict, exclude)
    tail = ["label"] if labelled else []
    return joined.select(*PAIR, "model_id", *config.type_columns(), *STATIC_COLUMNS, *tail)


def check_out_of_time(fit_cutoff: int, eval_cutoff: int, config: FeatureConfig = DEFAULT_CONFIG) -> None:
    """Fitting labels (days fit+1 .. fit+horizon) must end before the evaluation labels begin."""
    if fit_cutoff + config.horizon > eval_cutoff:
        raise ValueError(
            f"fitting labels end on day {fit_cutoff + config.horizon}, after the evaluation cutoff {eval_cutoff}"
        )


def out_of_time_split(raw: RawTables, fit_cutoff: int = 96, eval_cutoff: int = DEFAULT_CONFIG.cutoff,
                      config: FeatureConfig = DEFAULT_CONFIG, strict: bool = True,
                      exclude: Iterable[int] = (), clean_log: DataFrame | None = None) -> DataFrame:
    """The wide set at both cutoffs from one scan and one aggregation, tagged by ``cutoff``."""
    check_out_of_time(fit_cutoff, eval_cutoff, config)
    return wide_sets(raw, [fit_cutoff, eval_cutoff], config, True, None, strict, exclude, clean_log)


def feature_columns(df: DataFrame) -> list[str]:
    """Every column but keys, cutoff and label, in order."""
    return [c for c in df.columns if c not in (*PAIR, "label", "cutoff")]
