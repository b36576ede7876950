"""Key filters and repeatable de-duplication."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType


def require_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop rows where any of ``keys`` is null (or NaN for float keys).

    Written as plain ``isNotNull`` predicates so Parquet scans receive them as
    pushed filters.
    """
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    cond: Column | None = None
    for k in keys:
        term = F.col(k).isNotNull()
        if isinstance(types[k], (DoubleType, FloatType)):
            term = term & ~F.isnan(F.col(k))
        cond = term if cond is None else cond & term
    return df.where(cond) if cond is not None else df


def _order_fields(cols: Sequence[str], nulls_last: bool) -> list[Column]:
    fields: list[Column] = []
    for i, c in enumerate(cols):
        if nulls_last:
            fields.append(F.col(c).isNull().alias(f"_null_{i}"))
        fields.append(F.col(c).alias(f"_by_{i}"))
    return fields


def lowest_row(cols: Sequence[str], where: Column) -> Column:
    """Aggregate: the lowest of the rows that meet ``where``, compared as ``keep_lowest_per_key``
    does. Its fields ``_by_0``, ``_by_1`` and so on hold ``cols``."""
    return F.min(F.when(where, F.struct(*_order_fields(cols, nulls_last=True))))


def keep_lowest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str] | None = None,
    nulls_last: bool = True,
) -> DataFrame:
    """Keep one row per key: the row whose ``order_by`` columns are lowest.

    ``order_by`` defaults to all non-key columns in schema order, so only exact
    repeats tie and the result does not depend on input order or partitioning.
    Text compares in binary order, numbers numerically; nulls sort last unless
    ``nulls_last`` is false.

    Written as ``groupBy(keys).agg(min(struct))``: the partial aggregate runs
    before the shuffle, so a key that holds a large share of the rows sends at
    most one row per map task, never the whole group to one reducer.
    """
    rest = [c for c in df.columns if c not in keys]
    order = list(order_by) if order_by is not None else rest
    position = {c: i for i, c in enumerate(order)}
    carried = [F.col(c).alias(f"_row_{c}") for c in rest if c not in position]
    best = F.min(F.struct(*_order_fields(order, nulls_last), *carried)).alias("_best")
    out = df.groupBy(*keys).agg(best)
    picked = [
        F.col(f"_best._by_{position[c]}" if c in position else f"_best._row_{c}").alias(c) for c in rest
    ]
    return out.select(*keys, *picked).select(*df.columns)
