"""Invoice and sales reports against rows worked out by hand from the small made-up lines."""

from __future__ import annotations

from datetime import date, datetime

import pytest
from fixtures import MINI_LINES, bronze_frame
from support import assert_same_rows

from salesmart.plans import reports

MARCH_1, MARCH_7, MARCH_15 = datetime(2021, 3, 1, 9), datetime(2021, 3, 7, 12), datetime(2021, 3, 15, 8)
MARCH_1_LATE, MARCH_31, APRIL_1 = datetime(2021, 3, 1, 23, 59), datetime(2021, 3, 31, 23, 59), datetime(2021, 4, 1, 0, 1)

# Revenue, units, orders, customers and average order value come last in each sales report.
EXPECTED = {
    "invoice_totals": [
        ("1001", 1.0, MARCH_1, "UK", 3, 5, 20.0, 2),  # the padded copy of its first line differs from it, so both stay
        ("1002", 2.0, MARCH_1, "UK", 1, 4, 10.0, 1),
        ("1003", 2.0, MARCH_1_LATE, "UK", 1, 3, 30.0, 1),
        ("1006", 3.0, MARCH_7, "France", 1, 5, 0.0, 1),
        ("1008", 4.0, APRIL_1, "Germany", 1, 1, 20.0, 1),
        ("1009", 5.0, MARCH_31, "France", 1, 10, 100.0, 1),
        ("1010", 4.0, MARCH_15, "Germany", 1, 1, -5.0, 1),
    ],
    "customer_activity": [
        (1.0, 3, 1, 3.0, 1, MARCH_1, MARCH_1, 0),
        (2.0, 2, 2, 1.0, 1, MARCH_1, MARCH_1_LATE, 0),
        (3.0, 1, 1, 1.0, 1, MARCH_7, MARCH_7, 0),
        (4.0, 2, 2, 1.0, 2, MARCH_15, APRIL_1, 17),
        (5.0, 1, 1, 1.0, 1, MARCH_31, MARCH_31, 0),
    ],
    "sales_by_day_country": [
        (date(2021, 3, 1), "UK", 60.0, 12, 3, 2, 20.0),
        (date(2021, 3, 7), "France", 0.0, 5, 1, 1, 0.0),
        (date(2021, 3, 15), "Germany", -5.0, 1, 1, 1, -5.0),
        (date(2021, 3, 31), "France", 100.0, 10, 1, 1, 100.0),
        (date(2021, 4, 1), "Germany", 20.0, 1, 1, 1, 20.0),
    ],
    "sales_by_month_country": [
        (2021, 3, "UK", 60.0, 12, 3, 2, 20.0),
        (2021, 3, "France", 100.0, 15, 2, 2, 50.0),
        (2021, 3, "Germany", -5.0, 1, 1, 1, -5.0),
        (2021, 4, "Germany", 20.0, 1, 1, 1, 20.0),
    ],
    "sales_by_month": [(2021, 3, 155.0, 28, 6, 5, 155 / 6), (2021, 4, 20.0, 1, 1, 1, 20.0)],
    "sales_by_quarter": [(2021, 1, 155.0, 28, 6, 5, 155 / 6), (2021, 2, 20.0, 1, 1, 1, 20.0)],
}


@pytest.fixture(scope="module")
def landed(spark, tmp_path_factory):
    """A folder with the small lines and a second file that sends two of them again, with one new line."""
    folder = tmp_path_factory.mktemp("landed")
    again = [MINI_LINES[0], MINI_LINES[3], ("C1011", "B2", "BLUE JAR", -1, "2021-04-02 09:00:00", 10.0, 5.0, "France")]
    bronze_frame(spark).union(bronze_frame(spark, again, "again.csv")).write.parquet(f"{folder}/invoice_lines.parquet")
    return str(folder)


@pytest.mark.parametrize("name", EXPECTED)
def test_report_equals_rows_worked_out_by_hand(spark, landed, name):
    assert_same_rows([tuple(r) for r in getattr(reports, name)(spark, landed).collect()], EXPECTED[name])


def test_lines_sent_again_are_counted_in_both_files(spark, landed):
    got = {r.source_file: (r.repeated_lines, r.total_lines) for r in reports.redelivered_lines(spark, landed).collect()}
    assert got == {"lines_20210410_000.csv": (3, 14), "again.csv": (2, 3)}  # the first file held one of them twice
