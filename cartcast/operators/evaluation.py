"""Picks, recall, submission checks and scores.

Per-user choices use an aggregation (the largest ``(score, -product_id)``
struct per user) rather than a window, so a very busy account is combined on
the map side instead of being sorted whole in one task.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartcast.config import PAIR
from cartcast.operators.dealing import dealt
from cartcast.operators.ranking import ranged, running_totals
from cartcast.operators.sampling import poisson_count, uniform


def purchase_recall(scored: DataFrame, prediction: Column | None = None) -> DataFrame:
    """Confusion counts, recall (null without positives) and error rate (null for no rows)."""
    pred = (F.col("prediction") == 1) if prediction is None else prediction
    pred = F.coalesce(pred, F.lit(False))
    pos = F.col("label") == 1
    neg = F.col("label") == 0
    counts = scored.agg(
        F.count_if(pos).alias("positives"),
        F.count_if(pos & pred).alias("true_positives"),
        F.count_if(pos & ~pred).alias("false_negatives"),
        F.count_if(neg & pred).alias("false_positives"),
        F.count_if(neg & ~pred).alias("true_negatives"),
        F.count(F.lit(1)).alias("_rows"),
    )
    return counts.select(
        "positives", "true_positives", "false_negatives", "false_positives", "true_negatives",
        F.try_divide(F.col("true_positives").cast("double"), F.nullif(F.col("positives"), F.lit(0))).alias("recall"),
        F.try_divide((F.col("false_positives") + F.col("false_negatives")).cast("double"),
                     F.nullif(F.col("_rows"), F.lit(0))).alias("error_rate"),
    )


def best_product_per_user(scored: DataFrame, products: DataFrame | None = None, score: str = "score",
                          product: str = "product_id") -> DataFrame:
    """One row per user: the highest-scored product, ties to the lowest product id.

    ``products`` (with ``product_id``) restricts the choice to candidates.
    """
    rows = scored
    if products is not None:
        rows = rows.join(products.select(F.col("product_id").alias(product)), product, "left_semi")
    best = rows.groupBy("user_id").agg(F.max(F.struct(F.col(score), (-F.col(product)).alias("_neg"))).alias("_best"))
    return best.select("user_id", (-F.col("_best._neg")).alias(product), F.col(f"_best.{score}").alias(score))


def validate_submission(picks: DataFrame, catalogue: DataFrame) -> DataFrame:
    """``(user_id, sku_id, problem, rows)`` for repeated users and products outside the catalogue."""
    per_pair = picks.groupBy("user_id", "sku_id").agg(F.count(F.lit(1)).alias("rows"))
    per_user = per_pair.groupBy("user_id").agg(F.sum("rows").alias("_user_rows"))
    candidates = catalogue.select("sku_id").distinct().withColumn("_candidate", F.lit(True))
    checked = per_pair.join(per_user, "user_id").join(candidates, "sku_id", "left")
    problems = F.array(
        F.when(F.col("_user_rows") >= 2, F.lit("repeated_user")),
        F.when(F.col("_candidate").isNull(), F.lit("not_candidate")),
    )
    return checked.select(
        "user_id", "sku_id", F.explode(F.filter(problems, lambda p: p.isNotNull())).alias("problem"), "rows"
    )


def f_measure(p: Column, r: Column, beta: float = 1.0) -> Column:
    """(1 + b^2) P R / (b^2 P + R); 0 when both are 0, null when either is null."""
    b2 = F.lit(beta * beta)
    value = F.try_divide((F.lit(1.0) + b2) * p * r, b2 * p + r)
    return F.when(p.isNull() | r.isNull(), F.lit(None).cast("double")).when(
        (p == 0) & (r == 0), F.lit(0.0)
    ).otherwise(value)


def _ratio(num: Column, den: Column) -> Column:
    return F.try_divide(num.cast("double"), F.nullif(den, F.lit(0)))


def _per_user(picks: DataFrame, truth: DataFrame) -> DataFrame:
    """Per user: distinct picked pairs, distinct ordered pairs, and picked pairs that were ordered."""
    picked = picks.select("user_id", F.col("sku_id").alias("product_id")).distinct().withColumn("_p", F.lit(1))
    bought = truth.select(*PAIR).distinct().withColumn("_t", F.lit(1))
    pairs = picked.join(bought, PAIR, "full")
    return pairs.groupBy("user_id").agg(
        F.count(F.col("_p")).alias("_picked"),
        F.count(F.col("_t")).alias("_bought"),
        F.count_if(F.col("_p").isNotNull() & F.col("_t").isNotNull()).alias("_hits"),
    )


def _totals(prefix: str, picks_kept: Column, truth_kept: Column) -> list[Column]:
    """The six counts behind a score, over the users whose picks and orders are kept."""
    picked = (F.col("_picked") > 0) & picks_kept
    bought = (F.col("_bought") > 0) & truth_kept
    return [
        F.count_if(picked).alias(f"{prefix}picked_users"),
        F.count_if(bought).alias(f"{prefix}buyers"),
        F.count_if(picked & bought).alias(f"{prefix}users_hit"),
        F.count_if((F.col("_hits") > 0) & picks_kept & truth_kept).alias(f"{prefix}buyers_hit"),
        F.coalesce(F.sum(F.when(picks_kept, F.col("_picked"))), F.lit(0)).alias(f"{prefix}picked_pairs"),
        F.coalesce(F.sum(F.when(picks_kept & truth_kept, F.col("_hits"))), F.lit(0)).alias(f"{prefix}pairs_hit"),
    ]


def _score_struct(prefix: str, weights: tuple[float, float], betas: tuple[float, float]) -> Column:
    def c(name: str) -> Column:
        return F.col(prefix + name)

    pu, ru = _ratio(c("users_hit"), c("picked_users")), _ratio(c("users_hit"), c("buyers"))
    pp, rp = _ratio(c("pairs_hit"), c("picked_pairs")), _ratio(c("buyers_hit"), c("buyers"))
    fu, fp = f_measure(pu, ru, betas[0]), f_measure(pp, rp, betas[1])
    return F.struct(
        pu.alias("precision_user"), ru.alias("recall_user"), fu.alias("f_user"),
        pp.alias("precision_pair"), rp.alias("recall_pair"), fp.alias("f_pair"),
        (F.lit(weights[0]) * fu + F.lit(weights[1]) * fp).alias("score"),
    )


SCORE_COLUMNS = ["precision_user", "recall_user", "f_user", "precision_pair", "recall_pair", "f_pair", "score"]


def submission_score(picks: DataFrame, truth: DataFrame, weights: tuple[float, float] = (0.5, 0.5),
                     betas: tuple[float, float] = (1.0, 1.0)) -> DataFrame:
    """User-level and pair-level precision, recall and F of a pick list, and their weighted sum.

    ``picks`` has ``(user_id, sku_id)``; ``truth`` has ``(user_id, product_id)``.
    Repeated rows count once.  A pick is right at pair level if it is any product the user ordered.
    """
    totals = _per_user(picks, truth).agg(*_totals("", F.lit(True), F.lit(True)))
    return totals.select(_score_struct("", weights, betas).alias("_s")).select("_s.*")


def pick_outcomes(picks: DataFrame, truth: DataFrame) -> DataFrame:
    """The counts behind the submission score of a list with one pick per user, and the score's columns."""
    totals = _per_user(picks, truth).agg(*_totals("", F.lit(True), F.lit(True)))
    return totals.select("buyers", "picked_users", F.col("users_hit").alias("user_hits"),
                         F.col("pairs_hit").alias("pair_hits"),
                         _score_struct("", (0.5, 0.5), (1.0, 1.0)).alias("_s")).select(
        "buyers", "picked_users", "user_hits", "pair_hits", "_s.*")


def ranked_picks(scored: DataFrame, products: DataFrame, truth: DataFrame) -> DataFrame:
    """Each user's best candidate with ``user_hit`` (the user ordered something) and ``pair_hit`` (this product).

    The rows come dealt by range of their ranking (highest probability first, ties to the lowest
    user id), for :func:`hits_by_length` once they are stored.
    """
    picks = best_product_per_user(scored, products, score="probability")
    bought = truth.select(*PAIR).distinct()
    buyers = bought.select("user_id").distinct().withColumn("_buyer", F.lit(1))
    found = picks.join(buyers, "user_id", "left").join(bought.withColumn("_hit", F.lit(1)), PAIR, "left")
    return ranged(found.select("user_id", "probability", F.coalesce("_buyer", F.lit(0)).alias("user_hit"),
                               F.coalesce("_hit", F.lit(0)).alias("pair_hit")), [F.desc("probability"), F.asc("user_id")])


def hits_by_length(picks: DataFrame, buyers: int) -> DataFrame:
    """For every length of a stored list of :func:`ranked_picks`: hits so far, and the list's score.

    ``score`` is the mean of the user- and pair-level F with as many picks as users:
    (user hits + pair hits) / (length + buyers).
    """
    totals = running_totals(picks, {"n": F.lit(1), "user_hits": F.col("user_hit"), "pair_hits": F.col("pair_hit")})
    score = (F.col("user_hits") + F.col("pair_hits")) / (F.col("n") + F.lit(buyers))
    return totals.select("n", "probability", F.lit(buyers).cast("bigint").alias("buyers"), "user_hits", "pair_hits",
                         score.alias("score"))


def score_confidence(lists: Mapping[str, DataFrame], truth: DataFrame, draws: int = 1000, seed: int = 2) -> DataFrame:
    """Every measure of two pick lists and of their difference, with the range left open by chance among users.

    One row per list (its name, and ``gain``: the second less the first) and measure; ``low``
    and ``high`` are the 2.5% and 97.5% points over ``draws`` draws of users with replacement.
    A draw gives each user a Poisson number of copies with mean 1, hashed from the user's id, so
    all draws come from one pass and one draw serves both lists.  The users are few bytes but each
    has a thousand draws, so they are dealt to all tasks by number, not by size.
    """
    (first, one), (second, other) = lists.items()
    counts = ("_picked", "_bought", "_hits")
    both = _per_user(one, truth).withColumnsRenamed({c: f"{first}{c}" for c in counts}).join(
        _per_user(other, truth).withColumnsRenamed({c: f"{second}{c}" for c in counts}), "user_id", "full").fillna(0)
    drawn = dealt(both, "user_id").withColumn("draw", F.explode(F.sequence(F.lit(0), F.lit(draws))))
    # A column of its own, so that it is hashed once and not for every threshold.
    drawn = drawn.withColumn("chance", uniform(seed, ["draw", "user_id"]))
    copies = F.when(F.col("draw") == 0, F.lit(1)).otherwise(poisson_count(F.col("chance"), 1.0))

    def totals(name: str) -> list[Column]:
        picked, bought, hits = (F.col(f"{name}{c}") for c in counts)
        values = {"picked_users": picked > 0, "buyers": bought > 0, "users_hit": (picked > 0) & (bought > 0),
                  "buyers_hit": hits > 0, "picked_pairs": picked, "pairs_hit": hits}
        return [F.sum(F.col("copies") * v.cast("bigint")).alias(f"{name}_{c}") for c, v in values.items()]

    scored = drawn.withColumn("copies", copies).groupBy("draw").agg(*totals(first), *totals(second)).select(
        "draw", *[_score_struct(f"{name}_", (0.5, 0.5), (1.0, 1.0)).alias(name) for name in lists])
    rows = F.array(*[
        F.struct(F.lit(name).alias("list"), F.lit(m).alias("measure"), value.alias("value"))
        for m in SCORE_COLUMNS for name, value in (
            (first, F.col(f"{first}.{m}")), (second, F.col(f"{second}.{m}")), ("gain", F.col(f"{second}.{m}") - F.col(f"{first}.{m}")))])
    chance = F.percentile(F.when(F.col("draw") > 0, F.col("value")), F.array(F.lit(0.025), F.lit(0.975)))
    return scored.select("draw", F.inline(rows)).groupBy("list", "measure").agg(
        F.max(F.when(F.col("draw") == 0, F.col("value"))).alias("value"), chance.alias("range")).select(
        "list", "measure", "value", F.col("range")[0].alias("low"), F.col("range")[1].alias("high"))


def board_of(seed: int = 2) -> Column:
    """Board ``A`` or ``B`` of a user, from a seeded hash of ``user_id`` alone."""
    return F.when(uniform(seed, ["user_id"]) < F.lit(0.5), F.lit("A")).otherwise(F.lit("B"))


def leaderboard_split(buyers: DataFrame, seed: int = 2) -> DataFrame:
    """``(user_id, board)``: each true buyer on board A or B by a hash of the seed and the user id."""
    return buyers.select("user_id").distinct().select("user_id", board_of(seed).alias("board"))


def leaderboard_scores(picks: DataFrame, truth: DataFrame, seed: int = 2,
                       weights: tuple[float, float] = (0.5, 0.5), betas: tuple[float, float] = (1.0, 1.0)) -> DataFrame:
    """``(board, ...score columns)``: board A scores all picks against its buyers; board B scores
    against its buyers after removing submitted users who belong to board A.

    A user's board is a function of the user id, so both boards come from one
    aggregation over the per-user join of picks and orders.
    """
    buyer = F.col("_bought") > 0
    on_a = board_of(seed) == F.lit("A")
    per_user = _per_user(picks, truth)
    totals = per_user.agg(
        *_totals("a_", F.lit(True), on_a),
        *_totals("b_", ~(buyer & on_a), ~on_a),
    )
    rows = F.array(
        F.struct(F.lit("A").alias("board"), _score_struct("a_", weights, betas).alias("s")),
        F.struct(F.lit("B").alias("board"), _score_struct("b_", weights, betas).alias("s")),
    )
    return totals.select(F.inline(rows)).select("board", *[F.col(f"s.{c}").alias(c) for c in SCORE_COLUMNS])
