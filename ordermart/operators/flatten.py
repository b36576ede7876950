"""Flat output: array columns become comma-joined text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType


def flatten_arrays(df: DataFrame, sep: str = ",") -> DataFrame:
    """Turn every top-level array column into text joined by ``sep``.

    Null elements are skipped and a null array becomes the empty string, which
    is what ``concat_ws`` does (``array_join`` would give null).
    """
    cols = []
    for field in df.schema.fields:
        if isinstance(field.dataType, ArrayType):
            cols.append(F.concat_ws(sep, F.col(field.name)).alias(field.name))
        else:
            cols.append(F.col(field.name))
    return df.select(*cols)
