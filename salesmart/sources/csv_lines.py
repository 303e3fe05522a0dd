"""Parsing raw CSV export lines that were landed one row per physical line.

The export files follow common CSV quoting: a field holding a comma, a double
quote or surrounding spaces is wrapped in double quotes and inner quotes are
doubled.  Spark's own CSV reader cannot tell an empty quoted field (the empty
string) from an empty unquoted one (NULL), and it needs whole files, so the
lines are split here with a JVM regular expression instead: every line is
parsed independently, in parallel, with no shuffle.

A line table has the columns ``line_id`` (increasing with file and line
order), ``file_name``, ``line_no`` (1-based within the file; line 1 is the
header) and ``line``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.columns import (
    DECIMAL_NUMBER_PATTERN,
    INTEGER_PATTERN,
    lenient_double,
    strict_timestamp,
)

# Header of the export files and the bronze column each header field lands in, in file order.
EXPORT_HEADER = ("Invoice", "StockCode", "Description", "Quantity", "InvoiceDate", "Price", "Customer ID", "Country")
BRONZE_TEXT_COLUMNS = ("invoice", "stock_code", "description", "quantity", "invoice_date", "price", "customer_id", "country")

# A quoted field up to its closing quote; possessive, so that a field of any length is matched without backtracking.
_QUOTED = r'"[^"]*+(?:""[^"]*+)*+'
# One field: a quoted field with any text after its closing quote (or, when the quote is never closed, the rest of
# the line), or a run of non-comma characters.  The line is split after a comma is put in front of it, so every field
# follows a comma and no match is empty (an empty first field would otherwise be skipped).
_SPLIT = r",(" + _QUOTED + r'(?:"[^,]*+|\z)|[^,]*+)'
# A well-formed line of exactly eight fields: each field is quoted and closed, or does not
# start with a quote (an opening quote without its closing quote makes the line malformed).
_STRICT_FIELD = "(?:" + _QUOTED + r'"[^,]*+|(?:[^,"][^,]*+)?+)'
_EIGHT_FIELDS = "^" + _STRICT_FIELD + ("," + _STRICT_FIELD) * 7 + r"\z"


def line_text(line: Column | str = "line") -> Column:
    """The line without a trailing carriage return (part of a CRLF line ending)."""
    c = F.col(line) if isinstance(line, str) else line
    return F.regexp_replace(c, "\r$", "")


def split_fields(text: Column) -> Column:
    """Array of field values: quotes removed, doubled quotes undone, spaces kept.

    An empty unquoted field is NULL and an empty quoted field is ``''``.  Text
    after a closing quote belongs to the field, and a quote that is never closed
    takes in the rest of the line.
    """
    tokens = F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(_SPLIT), 1)

    def value(tok: Column) -> Column:
        parts = "(?s)^" + _QUOTED.replace('"', '"(', 1) + ')"?(.*)'
        inner = F.regexp_replace(F.regexp_extract(tok, parts, 1), '""', '"')
        quoted = F.concat(inner, F.regexp_extract(tok, parts, 2))
        return F.when(tok.startswith('"'), quoted).when(tok == "", F.lit(None).cast("string")).otherwise(tok)

    return F.transform(tokens, value)


def read_export_files(spark: SparkSession, path: str) -> DataFrame:
    """(file_name, text, fields) of every data line in a folder of CSV files, each with its header line first.

    Spark's CSV reader leaves out each file's header and blank lines, and cuts
    large files into splits.  It is told to take a whole line as one field,
    which is then split by :func:`split_fields`.
    """
    # A line that holds the separator counts as malformed to the reader, which then hands over the whole of it.
    name = F.url_decode(F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B")))  # as in a URI, where a plus stands for itself
    lines = (
        spark.read.schema("line string, whole string")
        .options(header=True, sep="\x01", quote="", lineSep="\n", columnNameOfCorruptRecord="whole")
        .csv(path).select(name.alias("file_name"), line_text(F.coalesce("whole", "line")).alias("text"))
    )
    return lines.where(F.col("text") != "").withColumn("fields", split_fields(F.col("text")))


def data_lines(lines: DataFrame) -> DataFrame:
    """Data lines only: header lines (line 1 of each file) and blank lines removed.

    Adds ``text`` (the line without its line ending) and ``fields`` (the split values).
    """
    with_text = lines.withColumn("text", line_text("line"))
    kept = with_text.where((F.col("line_no") != 1) & (F.col("text") != ""))
    return kept.withColumn("fields", split_fields(F.col("text")))


def _field(i: int) -> Column:
    return F.try_element_at(F.col("fields"), F.lit(i + 1))


def parse_invoice_lines(lines: DataFrame) -> DataFrame:
    """Typed bronze invoice lines from raw export lines, one row per data line.

    Text columns stay text (quantity and date are converted by the cleaning
    job); price and customer id become doubles, NULL where the text is not a
    decimal number.  Missing trailing fields are NULL and fields beyond the
    eighth are ignored.  Nothing is deduplicated.
    """
    return typed_lines(data_lines(lines))


def typed_lines(rows: DataFrame, empty_as_null: bool = False) -> DataFrame:
    """Bronze columns from split ``rows`` (file_name, fields); quoted empty fields become NULL too if ``empty_as_null``."""
    cols = []
    for i, name in enumerate(BRONZE_TEXT_COLUMNS):
        v = F.nullif(_field(i), F.lit("")) if empty_as_null else _field(i)
        if name in ("price", "customer_id"):
            v = lenient_double(v)
        cols.append(v.alias(name))
    cols.append(F.col("file_name").alias("source_file"))
    return rows.select(*cols)


def header_columns(lines: DataFrame) -> DataFrame:
    """(position, column_name) of the header fields, from the header line of the first file."""
    header = lines.where(F.col("line_no") == 1).agg(F.min_by(line_text("line"), F.col("line_id")).alias("text"))
    return header.select(F.posexplode(split_fields(F.col("text"))).alias("pos", "column_name")).select(
        (F.col("pos") + 1).cast("int").alias("position"), "column_name"
    )


def infer_column_types(lines: DataFrame) -> DataFrame:
    """Infer each header column's type from every non-empty value in the data lines.

    The type is the first of int, bigint, double, timestamp and string that
    all values fit.  Values are not trimmed.  A column whose values are all
    empty is string.  The per-position checks aggregate map-side, so only a
    few rows per task cross the shuffle.
    """
    values = data_lines(lines).select(F.posexplode("fields").alias("pos", "v"))
    values = values.where(F.col("v").isNotNull() & (F.col("v") != ""))
    is_integer = F.col("v").rlike(r"^[+-]?[0-9]+$")
    checks = values.groupBy((F.col("pos") + 1).cast("int").alias("position")).agg(
        F.count("*").alias("n"),
        F.bool_and(is_integer & F.col("v").try_cast("int").isNotNull()).alias("is_int"),
        F.bool_and(is_integer & F.col("v").try_cast("bigint").isNotNull()).alias("is_bigint"),
        F.bool_and(F.col("v").rlike(DECIMAL_NUMBER_PATTERN)).alias("is_double"),
        F.bool_and(strict_timestamp(F.col("v")).isNotNull()).alias("is_timestamp"),
    )
    data_type = (
        F.when(F.coalesce(F.col("n"), F.lit(0)) == 0, "string")
        .when(F.col("is_int"), "int")
        .when(F.col("is_bigint"), "bigint")
        .when(F.col("is_double"), "double")
        .when(F.col("is_timestamp"), "timestamp")
        .otherwise("string")
    )
    return header_columns(lines).join(checks, "position", "left").select(
        "position", "column_name", data_type.alias("data_type")
    )


def malformed_lines(lines: DataFrame) -> DataFrame:
    """Data lines that cannot become a well-formed invoice line, with the first failed check.

    Checks, in order: ``field_count`` (not exactly eight fields, or an
    unclosed quote), ``bad_quantity`` (not an optional minus sign and
    digits), ``bad_price`` (empty or not a decimal number) and
    ``bad_customer`` (non-empty and not a decimal number).
    """
    rows = data_lines(lines)
    quantity, price, customer = _field(3), _field(5), _field(6)
    reason = (
        F.when(~F.col("text").rlike(_EIGHT_FIELDS), "field_count")
        .when(~F.coalesce(quantity.rlike(INTEGER_PATTERN), F.lit(False)), "bad_quantity")
        .when(~F.coalesce(price.rlike(DECIMAL_NUMBER_PATTERN), F.lit(False)), "bad_price")
        .when(
            customer.isNotNull() & (customer != "") & ~customer.rlike(DECIMAL_NUMBER_PATTERN),
            "bad_customer",
        )
    )
    return rows.select("line_id", "file_name", "line_no", reason.alias("reason")).where(F.col("reason").isNotNull())
