"""Column expressions shared by the jobs; all are built-in Spark expressions."""

from sparkgrid.functions.numeric import (
    exact_product,
    exact_sum,
    half_up,
    stable_sum,
    thousandths,
)
from sparkgrid.functions.text import (
    decimal_text,
    full_match,
    in_slot,
    integer_text,
    lenient_timestamp,
    slot_pattern,
    source_key,
    strict_timestamp,
    trim_ws,
)

__all__ = [
    "decimal_text",
    "exact_product",
    "exact_sum",
    "full_match",
    "half_up",
    "in_slot",
    "integer_text",
    "lenient_timestamp",
    "slot_pattern",
    "stable_sum",
    "source_key",
    "strict_timestamp",
    "thousandths",
    "trim_ws",
]
