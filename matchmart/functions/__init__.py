"""Column expressions used by every layer; all are Spark built-ins, so they stay in codegen."""

from matchmart.functions.clean import (
    blank_to_null,
    clean_decimal,
    clean_int,
    date_key,
    date_parts,
    is_blank,
    label_to_slot,
    non_blank,
    parse_bool,
    parse_date,
    rate3,
    mean3_of_decimal_sum,
    safe_kd_ratio,
    trim_spaces,
    year_month_label,
)

__all__ = [
    "blank_to_null",
    "clean_decimal",
    "clean_int",
    "date_key",
    "date_parts",
    "is_blank",
    "label_to_slot",
    "non_blank",
    "parse_bool",
    "parse_date",
    "rate3",
    "mean3_of_decimal_sum",
    "safe_kd_ratio",
    "trim_spaces",
    "year_month_label",
]
