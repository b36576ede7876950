"""Column expressions built from Spark's own functions (JVM-side, codegen-friendly)."""

from ordermart.functions.scalars import (
    MONEY_TYPE,
    blank_to_null,
    haversine_km,
    normalise_city,
    normalise_state,
    pad_zip,
    parse_double_text,
    parse_int_text,
    parse_money,
    parse_score,
    parse_time,
    seller_label,
)

__all__ = [
    "MONEY_TYPE",
    "blank_to_null",
    "haversine_km",
    "normalise_city",
    "normalise_state",
    "pad_zip",
    "parse_double_text",
    "parse_int_text",
    "parse_money",
    "parse_score",
    "parse_time",
    "seller_label",
]
