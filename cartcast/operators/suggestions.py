"""Products that a shopper has not touched but similar shoppers have.

A few accounts touch a large share of all products.  Laid out as couples, their products would
grow with the square of the table, so these accounts are never paired out: each product keeps
which of them touched it, and products alike in that and in their number of users are of one kind.
Couples that only busy accounts have in common are then compared kind by kind.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartcast.config import DEFAULT_CONFIG, PAIR, FeatureConfig

KIND = ["busy", "users"]
OWN_KIND = ["own_busy", "own_users"]


def touched_together(touches: DataFrame, block: int = 1000, least: int = 2, about: Sequence[str] = ()) -> DataFrame:
    """``(product_id, other_id, both)``: how many users touched both of two products, if at least ``least`` did.

    ``touches`` has distinct pairs with ``touched``, the user's number of products.  The
    products of a very busy user are cut into blocks of about ``block``, and every two blocks
    meet in a task of their own, so no couple is lost and no task holds all of a user's.

    Columns ``about`` a product are carried along: ``own_<column>`` of the first, ``<column>`` of the other.
    """
    blocks = F.ceil(F.col("touched") / block).cast("int")
    own, every = F.pmod(F.xxhash64("product_id"), blocks).cast("int"), F.explode(F.sequence(F.lit(0), blocks - 1))
    first, other = ["product_id", *(f"own_{c}" for c in about)], ["other_id", *about]
    left = touches.select("user_id", "product_id", *[F.col(c).alias(f"own_{c}") for c in about], own.alias("a"), every.alias("b"))
    right = touches.select("user_id", F.col("product_id").alias("other_id"), *about, own.alias("b"), every.alias("a"))
    couples = left.join(right, ["user_id", "a", "b"]).where("product_id < other_id")
    counted = couples.groupBy(*first, *other).agg(F.count("*").alias("both")).where(F.col("both") >= least)
    swapped = [F.col(c).alias(name) for c, name in zip([*other, *first], [*first, *other], strict=True)]
    return counted.select(F.explode(F.array(F.struct(*first, *other, "both"), F.struct(*swapped, "both"))).alias("c")).select("c.*")


def busiest_users(touched: DataFrame, most: int, many: int) -> DataFrame:
    """``(user_id, bit)``: up to ``most`` users who touched more than ``many`` products, each with a bit of its own."""
    found = touched.where(F.col("touched") > many).orderBy(F.desc("touched"), "user_id").limit(most)
    return found.agg(F.sort_array(F.collect_list("user_id")).alias("ids")).select(
        F.posexplode("ids").alias("at", "user_id")).select("user_id", F.expr("shiftleft(1L, at)").alias("bit"))


def _common() -> Column:
    """How many busy accounts touched both products."""
    return F.bit_count(F.col("own_busy").bitwiseAND(F.col("busy")))


def _likeness(both: Column) -> Column:
    return both / (F.col("own_users") + F.col("users") - both)


def _best_first(key: str) -> list[Column]:
    return [F.desc("score"), F.desc("users"), F.asc(key)]


def _in_blocks(ranked: DataFrame, keys: Sequence[str], block: int) -> DataFrame:
    """Each key's candidates, best first, in lists of ``block``."""
    place = F.row_number().over(Window.partitionBy(*keys).orderBy(*_best_first("other_id"))) - 1
    return ranked.withColumn("block", F.floor(place / block).cast("int")).groupBy(*keys, "block").agg(
        F.collect_list(F.struct("other_id", "users", "score")).alias("others"))


def _to_busy_users(alike: DataFrame, busy: DataFrame) -> DataFrame:
    """``alike`` once for each busy account that touched the first product but not the other."""
    has = (F.col("own_busy").bitwiseAND(F.col("bit")) != 0) & (F.col("busy").bitwiseAND(F.col("bit")) == 0)
    return alike.join(F.broadcast(busy), has)


def suggested_products(actions: DataFrame, products: DataFrame, cutoff: int = DEFAULT_CONFIG.cutoff, k: int = 10,
                       config: FeatureConfig = DEFAULT_CONFIG, block: int = 16, most_busy: int = 8,
                       many: int = 1000) -> DataFrame:
    """Each user's ``k`` best untouched candidates at the cutoff, and whether the user then orders them.

    Two products are as alike as the users who touched both are many among those who touched
    either.  A candidate's score is its highest likeness to a product that the user touched;
    ties go to the candidate with more users, then to the lowest id.

    Among a product's likest candidates, one of a user's k best has fewer than k untouched ones
    before it, so only the first k plus as many as the user touched are looked up, in blocks.

    The ``most_busy`` busiest users with more than ``many`` products are compared by kinds of
    products.  A likeness that counts only them is exact for couples that no other user touched,
    and too low for the rest, whose own likeness then wins.
    """
    (first, last), seen = config.feature_days(cutoff), F.col("day") <= cutoff
    ordered = (F.col("utype") == config.order_type) & ~seen
    pairs = actions.where(F.col("day").between(first, last + config.horizon)).groupBy(*PAIR).agg(
        F.max(seen).alias("seen"), F.max(ordered).alias("bought")).checkpoint()  # read often, the log only once
    touches = pairs.where("seen").select(*PAIR)
    touched = touches.groupBy("user_id").agg(F.count("*").alias("touched"))
    busy = busiest_users(touched, most_busy, many)
    touches = touches.join(touched.join(F.broadcast(busy), "user_id", "left").fillna(0, ["bit"]), "user_id")
    candidates = products.select("product_id", F.lit(True).alias("listed")).distinct()
    known = touches.groupBy("product_id").agg(F.count("*").alias("users"), F.bit_or("bit").alias("busy")).join(
        candidates, "product_id", "left").fillna(False, ["listed"])
    others = touches.where("bit = 0").join(known, "product_id")

    both = F.col("both") + _common()
    alike = touched_together(others, least=1, about=[*KIND, "listed"]).where((both >= 2) & F.col("listed")).select(
        "product_id", "own_busy", "other_id", *KIND, _likeness(both).alias("score")).checkpoint()
    blocks = F.explode(F.sequence(F.lit(0), F.floor((F.col("touched") + k - 1) / block).cast("int"))).alias("block")
    by_product = others.select(*PAIR, blocks).join(_in_blocks(alike, ["product_id"], block), ["product_id", "block"])

    shared = known.where(F.bit_count("busy") >= 2)
    of_kind = shared.where("listed").select(F.col("product_id").alias("other_id"), *KIND, F.row_number().over(
        Window.partitionBy(*KIND).orderBy("product_id")).alias("nth"))
    kinds = of_kind.groupBy(*KIND).agg(F.count("*").alias("size"))
    own_kinds = shared.select(*[F.col(c).alias(f"own_{c}") for c in KIND]).distinct()
    alike_kinds = own_kinds.join(F.broadcast(kinds), _common() >= 2).withColumn("score", _likeness(_common()))

    askers = others.where(F.bit_count("busy") >= 2).select(
        "user_id", "touched", *[F.col(c).alias(f"own_{c}") for c in KIND]).distinct()
    deepest = askers.groupBy(*OWN_KIND).agg((F.max("touched") + k).alias("deepest"))
    upto = F.sum("size").over(Window.partitionBy(*OWN_KIND).orderBy(F.desc("score"), F.desc("users")))
    level = F.sum("size").over(Window.partitionBy(*OWN_KIND, "score", "users"))
    near = alike_kinds.withColumn("before", upto - level).join(deepest, OWN_KIND).where("before < deepest")
    ranked = near.join(of_kind, KIND).where("nth <= deepest").select(*OWN_KIND, "other_id", "users", "score")
    by_kind = askers.select("user_id", *OWN_KIND, blocks).join(_in_blocks(ranked, OWN_KIND, block), [*OWN_KIND, "block"])

    best_kinds = _to_busy_users(alike_kinds, busy).groupBy("user_id", *KIND).agg(F.max("score").alias("score"))
    columns = ["user_id", "other_id", "users", "score"]
    offered = by_product.select("user_id", F.inline("others")).unionByName(
        by_kind.select("user_id", F.inline("others"))).unionByName(
        _to_busy_users(alike, busy).select(*columns)).unionByName(
        best_kinds.join(of_kind.where(F.col("nth") <= k), KIND).select(*columns))
    scored = offered.groupBy("user_id", F.col("other_id").alias("product_id")).agg(
        F.max("score").alias("score"), F.first("users").alias("users")).join(touches.select(*PAIR), PAIR, "left_anti")
    position = F.row_number().over(Window.partitionBy("user_id").orderBy(*_best_first("product_id")))
    best = scored.withColumn("position", position).where(F.col("position") <= k)
    buyers = pairs.where("bought").select(*PAIR, F.lit(1).alias("label"))
    return best.join(buyers, PAIR, "left").select(*PAIR, "position", "score", F.coalesce("label", F.lit(0)).alias("label"))
