"""Small hand-written invoice lines for unit tests.

All rows are made up for the tests: invented invoices, products and
customers, chosen to hit the cleaning rules one by one.
"""

from __future__ import annotations

from datetime import datetime, timezone

BRONZE_DDL = (
    "invoice string, stock_code string, description string, quantity int, invoice_date string, "
    "price double, customer_id double, country string, source_file string, loaded_at timestamp"
)

_LOADED = datetime(2021, 4, 10, 2, 30, tzinfo=timezone.utc)

# The 14-line mini table: repeats, padding, a return, a zero quantity, missing keys,
# a quoted comma and a negative adjustment price.
MINI_LINES = [
    ("1001", "A1", "RED MUG", 2, "2021-03-01 09:00:00", 2.50, 1.0, "UK"),
    ("1001", "A1", "RED MUG", 2, "2021-03-01 09:00:00", 2.50, 1.0, "UK"),
    ("1001", "A1", " RED MUG ", 2, "2021-03-01 09:00:00", 2.50, 1.0, "UK"),
    ("1001", "B2", "BLUE JAR", 1, "2021-03-01 09:00:00", 10.00, 1.0, "UK"),
    ("1002", "A1", "RED MUG LARGE", 4, "2021-03-01 09:00:00", 2.50, 2.0, "UK"),
    ("1003", "B2", "AQUA JAR", 3, "2021-03-01 23:59:00", 10.00, 2.0, "UK"),
    ("C1004", "A1", "RED MUG", -2, "2021-03-02 10:00:00", 2.50, 1.0, "UK"),
    ("1005", "A1", "RED MUG", 0, "2021-03-03 10:00:00", 2.50, 2.0, "UK"),
    ("1006", "C3", None, 5, "2021-03-07 12:00:00", 0.00, 3.0, "France"),
    ("1007", "A1", "RED MUG", 1, "2021-04-09 12:00:00", 2.50, None, "UK"),
    (None, "A1", "RED MUG", 1, "2021-03-09 12:00:00", 2.50, 3.0, "France"),
    ("1008", "D4", "TRAY, OAK", 1, "2021-04-01 00:01:00", 20.00, 4.0, "Germany"),
    ("1009", "B2", "BLUE JAR", 10, "2021-03-31 23:59:00", 10.00, 5.0, "France"),
    ("1010", "E5", "ADJUST", 1, "2021-03-15 08:00:00", -5.00, 4.0, "Germany"),
]


def bronze_frame(spark, lines=MINI_LINES, source_file="lines_20210410_000.csv"):
    rows = [(*r, source_file, _LOADED) for r in lines]
    return spark.createDataFrame(rows, BRONZE_DDL)
