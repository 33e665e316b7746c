"""Per (user, product) aggregates anchored at a cutoff day.

Every feature is a conditional count over the pair's events in a window that
ends at the cutoff, so one hash aggregation (partial on the map side, final
after one shuffle on the pair) yields all of them.  The label window is read
in the same pass, which removes the separate label scan and label join.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartcast.config import DEFAULT_CONFIG, PAIR, FeatureConfig
from cartcast.operators.dealing import dealt

_SECONDS_PER_DAY = 86400


def _is_type(k: int) -> Column:
    return F.col("utype") == F.lit(k)


def _as_column(cutoff: int | Column) -> Column:
    return cutoff if isinstance(cutoff, Column) else F.lit(cutoff)


def recency_bands(config: FeatureConfig = DEFAULT_CONFIG) -> list[int]:
    """Upper day offsets (cutoff - day) of disjoint bands that every lag and span is a union of.

    With lags 1..3 and spans 3, 5, 7, 10, 14, 50 the bands are the offsets
    0, 1, 2, 3, 4-5, 6-7, 8-10, 11-14 and 15-50.
    """
    bounds = set(config.spans)
    for j in config.lags:
        bounds.update(o for o in (j - 1, j - 2) if o >= 0)
    return sorted(b for b in bounds if b >= 0)


def _cell(k: int, band: int) -> str:
    return f"_c{k}_{band}"


def band_of_offset(config: FeatureConfig = DEFAULT_CONFIG) -> list[int]:
    """Band index of each day offset 0 .. lookback; offsets beyond the last band map to nothing."""
    bands = recency_bands(config)
    out = []
    for offset in range(config.lookback + 1):
        hit = [i for i, upper in enumerate(bands) if offset <= upper]
        if not hit:
            break
        out.append(hit[0])
    return out


def recency_cell_exprs(cutoff: int | Column, config: FeatureConfig = DEFAULT_CONFIG) -> list[Column]:
    """One counter per (type, band).  Each event lands in exactly one cell: its band
    comes from one lookup in a literal array indexed by ``cutoff - day`` (null outside
    the window, so label-window days count nowhere), and each counter is one equality test."""
    c = _as_column(cutoff)
    width = len(recency_bands(config))
    lookup = F.array(*[F.lit(b) for b in band_of_offset(config)])
    cell = F.col("utype") * F.lit(width) + F.get(lookup, c - F.col("day"))
    return [
        F.count_if(cell == F.lit(k * width + i)).alias(_cell(k, i))
        for k in config.action_types
        for i in range(width)
    ]


def _bands_up_to(offset_hi: int, offset_lo: int, config: FeatureConfig) -> list[int]:
    bands = recency_bands(config)
    out, lower = [], 0
    for i, upper in enumerate(bands):
        if lower >= offset_lo and upper <= offset_hi:
            out.append(i)
        lower = upper + 1
    return out


def _cells_sum(k: int, bands: list[int]) -> Column:
    total = F.lit(0).cast("bigint")
    for i in bands:
        total = total + F.col(_cell(k, i))
    return total


def lag_columns(config: FeatureConfig = DEFAULT_CONFIG) -> list[Column]:
    """``t{k}_{j}``: type-k events on exactly day ``cutoff - j + 1``, from the cells."""
    return [
        _cells_sum(k, _bands_up_to(j - 1, j - 1, config)).alias(f"t{k}_{j}")
        for j in config.lags
        for k in config.action_types
    ]


def span_columns(config: FeatureConfig = DEFAULT_CONFIG) -> list[Column]:
    """``t{k}_l_{n}``: type-k events on days ``cutoff - n .. cutoff`` (n + 1 days), from the cells."""
    return [
        _cells_sum(k, _bands_up_to(n, 0, config)).alias(f"t{k}_l_{n}")
        for n in config.spans
        for k in config.action_types
    ]


def cell_columns(config: FeatureConfig = DEFAULT_CONFIG) -> list[str]:
    return [_cell(k, i) for k in config.action_types for i in range(len(recency_bands(config)))]


def type_count_exprs(config: FeatureConfig = DEFAULT_CONFIG, where: Column | None = None) -> list[Column]:
    """``utype_k``: events of type k (optionally only where ``where`` holds)."""
    return [
        F.count_if(_is_type(k) if where is None else (_is_type(k) & where)).alias(f"utype_{k}")
        for k in config.action_types
    ]


def first_module_expr(where: Column | None = None) -> Column:
    """Module code of the pair's earliest event, ties to the smallest code.

    The ordering key packs seconds since the origin (high 32 bits) and the code
    (low 32 bits) into one long; rows outside ``where`` have no key and are skipped, so ``min_by`` keeps a fixed-width buffer and the
    aggregation stays a hash aggregation with map-side combine.
    """
    ts = F.col("time")
    seconds = (
        (F.col("day").cast("long") - F.lit(1)) * F.lit(_SECONDS_PER_DAY)
        + F.hour(ts).cast("long") * F.lit(3600)
        + F.minute(ts).cast("long") * F.lit(60)
        + F.second(ts).cast("long")
    )
    order = seconds * F.lit(1 << 32) + (F.col("model_id").cast("long") + F.lit(1 << 31))
    if where is not None:
        order = F.when(where, order)
    return F.min_by(F.col("model_id"), order).alias("model_id")


def _window(actions: DataFrame, cutoff: int, lo_offset: int, hi_offset: int) -> DataFrame:
    return actions.where(F.col("day").between(cutoff + lo_offset, cutoff + hi_offset))


def pair_totals(actions: DataFrame, cutoff: int = DEFAULT_CONFIG.cutoff, lookback: int = DEFAULT_CONFIG.lookback,
                config: FeatureConfig = DEFAULT_CONFIG) -> DataFrame:
    """Six type counts per pair over days ``cutoff - lookback .. cutoff``."""
    return _window(actions, cutoff, -lookback, 0).groupBy(*PAIR).agg(*type_count_exprs(config))


def pair_daily_totals(actions: DataFrame, config: FeatureConfig = DEFAULT_CONFIG) -> DataFrame:
    """Six type counts per pair and day over the whole log."""
    return actions.groupBy(*PAIR, "day").agg(*type_count_exprs(config))


def first_attributes(actions: DataFrame, cutoff: int = DEFAULT_CONFIG.cutoff, lookback: int = DEFAULT_CONFIG.lookback,
                     config: FeatureConfig = DEFAULT_CONFIG) -> DataFrame:
    """One module code per active pair (its earliest event's), and the product's category and brand."""
    return (
        _window(actions, cutoff, -lookback, 0)
        .groupBy(*PAIR)
        .agg(first_module_expr(), F.min("cate").alias("cate"), F.min("brand").alias("brand"))
    )


def purchase_labels(actions: DataFrame, cutoff: int = DEFAULT_CONFIG.cutoff, horizon: int = DEFAULT_CONFIG.horizon,
                    config: FeatureConfig = DEFAULT_CONFIG) -> DataFrame:
    """Distinct pairs with an order on days ``cutoff + 1 .. cutoff + horizon``, labelled 1."""
    orders = _window(actions, cutoff, 1, horizon).where(_is_type(config.order_type))
    return orders.select(*PAIR).distinct().withColumn("label", F.lit(1).cast("int"))


def _label_expr(cutoff: Column, config: FeatureConfig) -> Column:
    bought = _is_type(config.order_type) & (F.col("day") > cutoff)
    return F.max(F.when(bought, F.lit(1)).otherwise(F.lit(0))).cast("int").alias("label")


def _active_expr(cutoff: Column) -> Column:
    return (F.count_if(F.col("day") <= cutoff) > F.lit(0)).alias("_active")


def _with_cutoffs(actions: DataFrame, cutoffs: Sequence[int], lo_offset: int, hi_offset: int,
                  log_rows: int = 0) -> DataFrame:
    """Tags each event with every cutoff whose window holds it (one pass for several cutoffs).

    For several, events are dealt by pair first: they are far smaller than a pair's counters at every cutoff.
    """
    if len(cutoffs) == 1:
        c = cutoffs[0]
        return _window(actions, c, lo_offset, hi_offset).withColumn("cutoff", F.lit(c))
    lo, hi = min(cutoffs) + lo_offset, max(cutoffs) + hi_offset
    candidates = F.array(*[F.lit(c) for c in cutoffs])
    day = F.col("day")
    owning = F.filter(candidates, lambda c: day.between(c + lo_offset, c + hi_offset))
    events = dealt(actions.where(day.between(lo, hi)), *PAIR, times=len(cutoffs), log_rows=log_rows)
    return events.withColumn("cutoff", F.explode(owning))


def pair_window_aggregate(actions: DataFrame, cutoffs: Sequence[int],
                          exprs: Callable[[Column], list[Column]],
                          config: FeatureConfig = DEFAULT_CONFIG, labelled: bool = True,
                          finish: Sequence[Column] = (), drop: Sequence[str] = (), log_rows: int = 0) -> DataFrame:
    """Rows ``(cutoff, user_id, product_id, ..., [label])`` for pairs active in each feature window.

    One aggregation keyed by (cutoff, pair) evaluates ``exprs(cutoff)`` and the
    label together; pairs whose only events lie in the label window are dropped.
    ``log_rows``, the size of the log behind ``actions``, keeps tasks small at several cutoffs.
    """
    hi = config.horizon if labelled else 0
    tagged = _with_cutoffs(actions, list(cutoffs), -config.lookback, hi, log_rows)
    c = F.col("cutoff")
    columns = list(exprs(c))
    if labelled:
        columns += [_label_expr(c, config), _active_expr(c)]
    grouped = tagged.groupBy("cutoff", *PAIR).agg(*columns)
    if labelled:
        grouped = grouped.where(F.col("_active")).drop("_active")
    if finish:
        keep = [c for c in grouped.columns if c not in drop]
        grouped = grouped.select(*[c for c in keep if c != "label"], *finish, *(["label"] if labelled else []))
    return grouped


def recency_aggregate(actions: DataFrame, cutoffs: Sequence[int], config: FeatureConfig = DEFAULT_CONFIG,
                      labelled: bool = True, log_rows: int = 0) -> DataFrame:
    """The 54 recency counts (and the label) per (cutoff, pair), from one aggregation of 54 cells."""
    return pair_window_aggregate(
        actions, cutoffs, lambda c: recency_cell_exprs(c, config), config, labelled,
        finish=lag_columns(config) + span_columns(config), drop=cell_columns(config), log_rows=log_rows,
    )


def basic_aggregate(actions: DataFrame, cutoffs: Sequence[int], config: FeatureConfig = DEFAULT_CONFIG,
                    labelled: bool = True) -> DataFrame:
    """Module code and six window type counts (and the label) per (cutoff, pair)."""

    def exprs(c: Column) -> list[Column]:
        seen = F.col("day") <= c
        return [first_module_expr(where=seen)] + type_count_exprs(config, where=seen)

    return pair_window_aggregate(actions, cutoffs, exprs, config, labelled)


def sliding_recency(daily: DataFrame, first: int, last: int, config: FeatureConfig = DEFAULT_CONFIG) -> DataFrame:
    """The recency lists and the label of every pair at every cutoff from ``first`` to ``last``.

    ``daily`` holds the pairs' totals per day (:func:`pair_daily_totals`).  A pair's running
    totals are laid out day by day, at most one row for each day of the log; a span's count is
    the running total at its end less the one before its start.  So neither events nor their
    sums are repeated for each cutoff.
    """
    types = config.type_columns()
    own = daily.where(F.col("day").between(first - config.lookback, last + config.horizon))
    pairs = own.groupBy(*PAIR).agg(
        F.map_from_entries(F.collect_list(F.struct("day", F.array(*types)))).alias("counts"), F.min("day").alias("start"))
    none = F.array(*[F.lit(0).cast("bigint")] * len(types))
    days = F.transform(F.sequence("start", F.lit(last + config.horizon)), lambda day: F.struct(
        day.alias("cutoff"), F.coalesce(F.try_element_at("counts", day), none).alias("n")))
    by_day = Window.partitionBy(*PAIR).orderBy("cutoff")
    upto = by_day.rowsBetween(Window.unboundedPreceding, 0)
    running = pairs.select(*PAIR, F.inline(days)).select(
        *PAIR, "cutoff", F.array(*[F.sum(F.col("n")[i]).over(upto) for i in range(len(types))]).alias("total"))

    # Running totals so many days earlier; none before the pair's first day.
    offsets = sorted({*config.lags, *(j - 1 for j in config.lags), *(n + 1 for n in config.spans), config.lookback + 1} - {0})
    earlier = {o: F.coalesce(F.lag("total", o).over(by_day), none).alias(f"total_{o}") for o in offsets}
    orders = config.action_types.index(config.order_type)
    bought = F.lead("total", config.horizon).over(by_day)[orders] > F.col("total")[orders]
    laid = running.select(*PAIR, "cutoff", F.col("total").alias("total_0"), *earlier.values(),
                          F.when(bought, 1).otherwise(0).alias("label")).where(F.col("cutoff").between(first, last))

    def between(start: int, stop: int) -> Column:
        return F.array(*[F.col(f"total_{stop}")[i] - F.col(f"total_{start}")[i] for i in range(len(types))])

    active = sum((F.col("total_0")[i] - F.col(f"total_{config.lookback + 1}")[i] for i in range(len(types))), F.lit(0)) > 0
    return laid.where(active).select("cutoff", *PAIR, *[between(j, j - 1).alias(f"t_{j}") for j in config.lags],
                                     *[between(n + 1, 0).alias(f"t_l_{n}") for n in config.spans], "label")


def lag_day_counts(actions: DataFrame, cutoff: int = DEFAULT_CONFIG.cutoff,
                   config: FeatureConfig = DEFAULT_CONFIG) -> DataFrame:
    """``t{k}_{j}`` per pair active in the feature window."""
    return recency_features(actions, cutoff, config).select(*PAIR, *config.lag_columns())


def trailing_counts(actions: DataFrame, cutoff: int = DEFAULT_CONFIG.cutoff,
                    config: FeatureConfig = DEFAULT_CONFIG) -> DataFrame:
    """``t{k}_l_{n}`` per pair active in the feature window."""
    return recency_features(actions, cutoff, config).select(*PAIR, *config.span_columns())


def recency_features(actions: DataFrame, cutoff: int = DEFAULT_CONFIG.cutoff,
                     config: FeatureConfig = DEFAULT_CONFIG) -> DataFrame:
    """All 54 recency counts per pair active in the feature window; events after the cutoff are not read."""
    return recency_aggregate(actions, [cutoff], config, labelled=False).drop("cutoff")


def labelled_recency_pairs(actions: DataFrame, cutoff: int = DEFAULT_CONFIG.cutoff,
                           config: FeatureConfig = DEFAULT_CONFIG) -> DataFrame:
    """Recency counts plus the purchase label, before any profile or product join."""
    return recency_aggregate(actions, [cutoff], config, labelled=True).drop("cutoff")


def unseen_buyer_pairs(actions: DataFrame, cutoff: int = DEFAULT_CONFIG.cutoff,
                       config: FeatureConfig = DEFAULT_CONFIG) -> DataFrame:
    """Pairs that ordered in the label window with no event at all in the feature window."""
    c = F.lit(cutoff)
    events = _window(actions, cutoff, -config.lookback, config.horizon)
    bought = _is_type(config.order_type) & (F.col("day") > c)
    return (
        events.groupBy(*PAIR)
        .agg(F.count_if(bought).alias("_orders"), F.count_if(F.col("day") <= c).alias("_active"))
        .where((F.col("_orders") > 0) & (F.col("_active") == 0))
        .select(*PAIR)
    )


def comment_summary(comments: DataFrame, as_of: str | None = None) -> DataFrame:
    """Per product: summed review band, summed bad-review flag, mean bad-review share.

    The mean is an exact decimal sum divided by the count, so it does not depend
    on the order in which partitions are combined.
    """
    rows = comments if as_of is None else comments.where(F.col("dt") <= F.lit(as_of).cast("date"))
    rate = F.col("bad_comment_rate")
    return rows.groupBy("product_id").agg(
        F.sum("comment_num").cast("bigint").alias("comment_num"),
        F.sum("has_bad_comment").cast("bigint").alias("has_bad_comment"),
        F.try_divide(F.sum(rate.cast("decimal(30,12)")).cast("double"), F.count(rate)).alias("bad_comment_rate"),
    )
