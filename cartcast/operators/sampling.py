"""Repeatable sampling keyed by row content.

``DataFrame.sample`` draws per partition, so its result changes with the
partitioning.  Here every row's draw is a hash of the seed and the row's key,
which gives the same rows for the same input on any cluster.  The hash is the
MD5 of ``seed:key...`` as text, so any SQL engine can reproduce the draw.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartcast.config import PAIR

_HEX_DIGITS = 13
_SCALE = float(1 << (4 * _HEX_DIGITS))


#: Above this mean number of draws the thresholds would be too many for one expression.
MOST_COPIES = 100


def uniform(seed: int, keys: Sequence[Column | str]) -> Column:
    """A value in [0, 1) that depends only on the seed and the key values: the first
    52 bits of MD5(``seed:key1:key2...``) divided by 2^52."""
    parts = [F.lit(str(seed))] + [(F.col(k) if isinstance(k, str) else k).cast("string") for k in keys]
    digest = F.md5(F.concat_ws(":", *parts))
    bits = F.conv(F.substring(digest, 1, _HEX_DIGITS), 16, 10).cast("bigint")
    return bits.cast("double") / F.lit(_SCALE)


def poisson_thresholds(mean: float, tail: float = 1e-17) -> list[float]:
    """Cumulative Poisson probabilities P(X <= k) for k = 0, 1, ... until the tail is negligible."""
    if mean <= 0:
        return [1.0]
    if mean > MOST_COPIES:
        raise ValueError(f"a row can be drawn {MOST_COPIES} times on average at most, not {mean}")
    out, term, total = [], math.exp(-mean), 0.0
    while len(out) <= mean or term > tail:
        total += term
        out.append(total)
        term *= mean / len(out)
    return out


def poisson_count(u: Column, mean: float) -> Column:
    """Inverse-CDF draw: the number of thresholds at or below ``u``."""
    return sum((F.when(u >= F.lit(t), F.lit(1)).otherwise(F.lit(0)) for t in poisson_thresholds(mean)), F.lit(0))


def _default_keys(df: DataFrame) -> list[str]:
    keys = [c for c in ("cutoff", *PAIR) if c in df.columns]
    return keys if set(PAIR) <= set(keys) else list(df.columns)


def sample_copies(df: DataFrame, fraction: float, seed: int = 2, with_replacement: bool = True,
                  keys: Sequence[str] | None = None) -> Column:
    """How many times a row is drawn: Poisson(``fraction``) with replacement, else 0 or 1."""
    u = uniform(seed, keys or _default_keys(df))
    if with_replacement:
        return poisson_count(u, fraction)
    return F.when(u < F.lit(fraction), F.lit(1)).otherwise(F.lit(0))


def repeat_rows(df: DataFrame, copies: Column) -> DataFrame:
    """Each row repeated ``copies`` times (0 drops it), in one pass with no shuffle."""
    drawn = df.withColumn("_copies", copies).where(F.col("_copies") > 0)
    return drawn.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))).drop("_copies", "_copy")


def sample_rows(df: DataFrame, fraction: float, seed: int = 2, with_replacement: bool = True,
                keys: Sequence[str] | None = None) -> DataFrame:
    """Each row kept with probability ``fraction``, or repeated Poisson(``fraction``) times."""
    if not with_replacement:
        return df.where(uniform(seed, keys or _default_keys(df)) < F.lit(fraction))
    return repeat_rows(df, sample_copies(df, fraction, seed, True, keys))


def sample_negatives(df: DataFrame, fraction: float = 0.01, seed: int = 2, with_replacement: bool = True,
                     keys: Sequence[str] | None = None) -> DataFrame:
    """A seeded sample of the ``label = 0`` rows, unchanged in every column."""
    return sample_rows(df.where(F.col("label") == 0), fraction, seed, with_replacement, keys)


def rebalance(df: DataFrame, fraction: float = 0.01, seed: int = 2, with_replacement: bool = True,
              keys: Sequence[str] | None = None) -> DataFrame:
    """Every positive row once plus the sampled negatives, repeated draws kept.

    One pass: each row gets a number of copies (1 for a positive, its draw for a
    negative), so the input plan runs once however it was built.
    """
    label = F.col("label")
    copies = F.when(label == 1, F.lit(1)).when(label == 0, sample_copies(df, fraction, seed, with_replacement, keys))
    return repeat_rows(df, F.coalesce(copies, F.lit(0)))
