"""Top-k per group and previews in a fixed order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    k: int,
    rank_col: str = "rank",
    ties: str = "row_number",
) -> DataFrame:
    """Keep the first ``k`` rows of each group in ``order`` and number them.

    ``ties='row_number'`` gives 1..k with ties broken by ``order``;
    ``ties='rank'`` gives shared ranks that skip (1, 2, 2, 4) and may keep more
    than ``k`` rows. Spark plans a partial group limit before the shuffle, so a
    large group sends at most ``k`` rows per map task.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    fn = F.row_number() if ties == "row_number" else F.rank()
    return df.withColumn(rank_col, fn.over(w)).where(F.col(rank_col) <= k)
