"""Mixing sources to target weights by Poisson replication.

Each document is repeated a Poisson-distributed number of times whose mean is its source's
target repetition rate, so the sources reach their weights on average with one independent
draw per document.  The draw inverts the distribution at a number hashed from seed and
doc_id: any partitioning, and any repeated task, gives the same copies.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartcast.llm.tables import stored, unused

#: Means above this are drawn as a sum of equal smaller ones, since exp(-mean) must not vanish.
MOST_MEAN = 16.0


def _uniform(*keys: Column) -> Column:
    """A number in [0, 1) from the top 53 bits of a hash."""
    return F.shiftrightunsigned(F.xxhash64(*keys), 11) / F.lit(float(1 << 53))


def poisson(mean: Column, *keys: Column) -> Column:
    """The smallest n whose cumulative probability exceeds the number hashed from ``keys``."""
    draws = F.greatest(F.ceil(mean / MOST_MEAN), F.lit(1)).cast("int")
    part = mean / draws

    def inverted(draw: Column) -> Column:
        u = _uniform(draw, *keys)
        state = F.struct(F.exp(-part).alias("p"), F.exp(-part).alias("below"), F.lit(0).alias("n"))

        def step(s: Column, k: Column) -> Column:
            p = s["p"] * part / k
            return F.when(s["below"] > u, s).otherwise(
                F.struct(p.alias("p"), (s["below"] + p).alias("below"), k.alias("n")))

        # Beyond 2 * mean + 40 less than 2**-53 of the distribution is left.
        return F.aggregate(F.sequence(F.lit(1), (2 * part).cast("int") + 40), state, step, lambda s: s["n"])

    return F.aggregate(F.transform(F.sequence(F.lit(1), draws), inverted), F.lit(0), lambda a, b: a + b)


def repetition_rates(docs: DataFrame, weights: Mapping[str, float] | None = None, exponent: float = 0.7,
                     epochs: float = 1.0) -> DataFrame:
    """source and rate: how often a document of the source is repeated on average.

    A source's size is the UTF-8 bytes of its texts, plus one each.  The mix is as large as
    ``epochs`` times the corpus.  Without ``weights`` (source -> share) a source's share
    follows its size to the power ``exponent``, which lifts small sources; with them, sources
    that are not named get none.  A null source is a source of its own.
    """
    sizes = docs.groupBy("source").agg(F.sum(F.octet_length(F.coalesce("text", F.lit(""))) + 1).alias("size"))
    if weights is None:
        weighed = stored(sizes.withColumn("weight", F.pow("size", F.lit(exponent))), "mixing-sizes")
    else:
        named = docs.sparkSession.createDataFrame(list(weights.items()), "source string, weight double")
        weighed = stored(sizes.join(named, "source", "left").fillna(0.0, ["weight"]), "mixing-sizes")
    total, share = weighed.agg(F.sum("size"), F.sum("weight")).first()
    rate = F.col("weight") / F.lit(float(share or 1)) * F.lit(float(total or 0) * epochs) / F.col("size")
    return weighed.select("source", rate.alias("rate"))


def mixed(docs: DataFrame, weights: Mapping[str, float] | None = None, exponent: float = 0.7, epochs: float = 1.0,
          seed: int = 1, copy: str | None = None) -> DataFrame:
    """The corpus resampled to its target weights, in a globally shuffled order.

    Keeps the columns of ``docs``; with ``copy``, a column of that name (lengthened if ``docs``
    has it already) numbers a document's copies from 0.  Rows with equal doc_ids are drawn alike.  Order: rows are dealt to
    partitions by a hash and sorted by it inside them, so written files are a random cut.
    """
    # Stored, so that Spark knows the rates' true size and broadcasts them only if they are few.
    rates = stored(repetition_rates(docs, weights, exponent, epochs), "mixing-rates")
    rate, number, place, of = (unused(docs, name) for name in ("rate", copy or "copy", "place", "rate_source"))
    rates = rates.withColumnsRenamed({"source": of, "rate": rate})
    joined = docs.join(rates, F.col("source").eqNullSafe(F.col(of)))
    count = poisson(F.col(rate), F.lit(seed), F.col("doc_id"))
    copies = joined.withColumn(place, count).where(F.col(place) > 0).withColumn(
        number, F.explode(F.sequence(F.lit(0), F.col(place) - 1)))
    shuffled = copies.withColumn(place, F.xxhash64(F.lit(seed + 1), "doc_id", number)).repartition(place)
    return shuffled.sortWithinPartitions(place).select(*docs.columns, *([number] if copy else []))
