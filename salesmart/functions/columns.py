"""Column builders shared by the operators.

Every function returns a ``Column`` made of built-in Spark expressions, so it
stays inside whole-stage code generation.  Dates are derived from the epoch
value of a timestamp rather than from the session time zone: invoice times are
shop wall-clock times stored as UTC instants, and their calendar date must not
move when a session runs in another zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000

# Text layout of a well-formed invoice time: yyyy-MM-dd HH:mm:ss, two-digit fields.
STRICT_TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"

# A plain decimal number: optional sign, digits with an optional fraction (no exponent).
DECIMAL_NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"

# An integer literal: optional minus sign and digits.
INTEGER_PATTERN = r"^-?[0-9]+\z"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def line_amount(quantity: ColumnOrName = "quantity", price: ColumnOrName = "price") -> Column:
    """Quantity times unit price; NULL when either side is NULL."""
    return _col(quantity) * _col(price)


def utc_date(ts: ColumnOrName) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    micros = F.unix_micros(_col(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_hour_start(ts: ColumnOrName) -> Column:
    """The timestamp truncated to the start of its UTC hour."""
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(F.floor(micros / F.lit(MICROS_PER_HOUR)) * F.lit(MICROS_PER_HOUR))


def month_start(d: ColumnOrName) -> Column:
    """First day of the month of a date."""
    return F.trunc(_col(d), "month")


def strict_timestamp(text: ColumnOrName) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` text as a UTC instant.

    Only text with exactly that layout, two-digit fields and a real calendar
    date and time becomes a timestamp; anything else (other layouts, February
    30, hour 24, second 60) gives NULL, so one bad value never fails a job.
    Timestamps that are already typed pass through unchanged.
    """
    s = _col(text)
    return F.when(s.rlike(STRICT_TIMESTAMP_PATTERN), F.concat(s, F.lit("Z")).try_cast("timestamp"))


def is_decimal_number(text: ColumnOrName) -> Column:
    """True when the text is a plain decimal number such as ``-12``, ``2.70`` or ``.5``."""
    return _col(text).rlike(DECIMAL_NUMBER_PATTERN)


def lenient_double(text: ColumnOrName) -> Column:
    """Decimal-number text (surrounding spaces allowed) as a double, else NULL."""
    t = F.trim(_col(text))
    return F.when(is_decimal_number(t), t.try_cast("double"))


def lenient_int(value: ColumnOrName, is_text: bool) -> Column:
    """Convert a quantity to int the way a non-ANSI cast through double would.

    Text must be a decimal number (surrounding spaces allowed); the value is
    truncated toward zero, so ``2.7`` gives 2 and ``0.5`` gives 0.  Other text
    and out-of-range values give NULL.  Numeric input is cast directly.
    """
    v = _col(value)
    if not is_text:
        return v.try_cast("double").try_cast("int")
    t = F.trim(v)
    return F.when(is_decimal_number(t), t.try_cast("double").try_cast("int"))


def not_missing(c: ColumnOrName) -> Column:
    """True unless the value is NULL or a floating NaN."""
    col = _col(c)
    return col.isNotNull() & ~F.isnan(col)


def year_of(ts: ColumnOrName) -> Column:
    return F.year(utc_date(ts))


def quarter_of(ts: ColumnOrName) -> Column:
    return F.quarter(utc_date(ts))


def month_of(ts: ColumnOrName) -> Column:
    return F.month(utc_date(ts))


def day_of_week(ts: ColumnOrName) -> Column:
    """Day of the week of the UTC date, 1 = Sunday ... 7 = Saturday."""
    return F.dayofweek(utc_date(ts))


def add_calendar_parts(df, ts: str = "InvoiceDate", names=("Year", "Quarter", "Month", "DayOfWeek")):
    """Add year, quarter, month and day of week of ``ts``; NULL where ``ts`` is NULL."""
    y, q, m, d = names
    return df.withColumns(
        {y: year_of(ts), q: quarter_of(ts), m: month_of(ts), d: day_of_week(ts)}
    )


def average_order_value(revenue: ColumnOrName = "Revenue", orders: ColumnOrName = "OrderCount") -> Column:
    """Revenue over distinct orders, unrounded; NULL when there are no orders."""
    return F.try_divide(_col(revenue), _col(orders))


def text_length(c: ColumnOrName = "description") -> Column:
    """Length in Unicode code points."""
    return F.length(_col(c))


def longest_text_rank(c: ColumnOrName) -> Column:
    """Sort key under which the longest text is smallest, ties to the smaller string.

    NULL text gives a NULL key, which ``min`` ignores.
    """
    col = _col(c)
    return F.when(col.isNotNull(), F.struct((-text_length(col)).alias("neg_len"), col.alias("text")))


def fold_text(c: ColumnOrName) -> Column:
    """Lower-case text without surrounding spaces, tabs, line breaks or non-breaking spaces."""
    return F.lower(F.regexp_replace(_col(c), r"^[\s\u00A0]+|[\s\u00A0]+$", ""))


# Segment names by cluster number 0, 1, 2; any other number (or NULL) is the default.
SEGMENT_LABELS = ("VIP", "Loyal", "Potential")
DEFAULT_SEGMENT = "At Risk"


def segment_label(cluster: ColumnOrName, labels=SEGMENT_LABELS, default: str = DEFAULT_SEGMENT) -> Column:
    """Name a cluster number: 0, 1, 2 get ``labels``; anything else gets ``default``."""
    c = _col(cluster)
    expr = None
    for i, name in enumerate(labels):
        expr = F.when(c == i, name) if expr is None else expr.when(c == i, name)
    return expr.otherwise(default) if expr is not None else F.lit(default)
