"""The command line lists the reports and runs one into a Parquet folder."""

from __future__ import annotations

from conftest import data_root

from salesmart.__main__ import main, report_names


def test_report_names_cover_the_reports():
    names = report_names()
    assert "customer_rfm" in names and "full_refresh" in names
    assert "silver" not in names and "late_lines" not in names


def test_report_command_writes_rows(spark, scratch_dir, capsys):
    assert main(["reports"]) == 0
    assert "sales_by_month" in capsys.readouterr().out.split()
    out = f"{scratch_dir}/monthly"
    assert main(["report", "sales_by_month", "--data-dir", str(data_root() / "sf0.001"), "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0
