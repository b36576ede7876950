"""Repeatable Bernoulli sampling driven by a hash of the row key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SCALE = float(1 << 53)


def uniform_by_key(key: str | Column, seed: int) -> Column:
    """A value in [0, 1) that depends only on the key and the seed.

    Unlike ``rand()``, it does not change with partitioning or task retries, so
    a lost executor recomputes exactly the same sample.
    """
    k = F.col(key) if isinstance(key, str) else key
    h = F.xxhash64(F.lit(int(seed)), k)
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(_SCALE)


def bernoulli_sample(df: DataFrame, key: str, fraction: float, seed: int) -> DataFrame:
    """Keep each row independently with probability ``fraction``.

    Every row is drawn on its own, so the sample is stratified by any column:
    within each stratum the kept share concentrates around ``fraction``.
    """
    return df.where(uniform_by_key(key, seed) < F.lit(float(fraction)))
