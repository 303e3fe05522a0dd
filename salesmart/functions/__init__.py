"""Column builders: amounts, calendar parts, strict parsing and labels."""

from salesmart.functions.columns import (
    DEFAULT_SEGMENT,
    SEGMENT_LABELS,
    add_calendar_parts,
    average_order_value,
    day_of_week,
    fold_text,
    is_decimal_number,
    lenient_double,
    lenient_int,
    line_amount,
    longest_text_rank,
    month_of,
    month_start,
    not_missing,
    quarter_of,
    segment_label,
    strict_timestamp,
    text_length,
    utc_date,
    utc_hour_start,
    year_of,
)

__all__ = [
    "DEFAULT_SEGMENT",
    "SEGMENT_LABELS",
    "add_calendar_parts",
    "average_order_value",
    "day_of_week",
    "fold_text",
    "is_decimal_number",
    "lenient_double",
    "lenient_int",
    "line_amount",
    "longest_text_rank",
    "month_of",
    "month_start",
    "not_missing",
    "quarter_of",
    "segment_label",
    "strict_timestamp",
    "text_length",
    "utc_date",
    "utc_hour_start",
    "year_of",
]
