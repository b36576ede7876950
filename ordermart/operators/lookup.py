"""Joins against lookup tables, broadcast only when their size is known small."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def join_lookup(df: DataFrame, lookup: DataFrame, on: str | Sequence[str], how: str = "left") -> DataFrame:
    """Join ``lookup`` onto ``df`` without a broadcast hint.

    Spark broadcasts the lookup only when its size is checked to be small:
    at planning time from the files' size statistics
    (``spark.sql.autoBroadcastJoinThreshold``) and, with AQE, again from the
    lookup's actual size at run time. A lookup that grows past the threshold
    falls back to a sort-merge join instead of being shipped to every executor.
    """
    return df.join(lookup, on=on, how=how)
