"""Command line: run the batch flow or a named report with ``spark-submit`` or ``python -m salesmart``.

    python -m salesmart full-refresh --bronze PATH --root PATH [--format parquet]
    python -m salesmart report NAME --data-dir PATH --out PATH
    python -m salesmart reports

The session comes from the environment (``spark-submit`` options or
``SPARK_*`` settings); the command does not change its configuration.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from salesmart.plans import jobs, reports


def report_names() -> list[str]:
    """Names of the reports that take (spark, data_dir)."""
    names = []
    for name, fn in inspect.getmembers(reports, inspect.isfunction):
        if fn.__module__ != reports.__name__ or name.startswith("_"):
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "data_dir"] and name not in ("bronze", "silver", "export_lines"):
            names.append(name)
    return sorted(names)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="salesmart", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    refresh = sub.add_parser("full-refresh", help="bronze to silver, gold, segments and audits")
    refresh.add_argument("--bronze", required=True)
    refresh.add_argument("--root", required=True)
    refresh.add_argument("--format", default="parquet")
    one = sub.add_parser("report", help="run one named report and write its rows as Parquet")
    one.add_argument("name", choices=report_names())
    one.add_argument("--data-dir", required=True)
    one.add_argument("--out", required=True)
    sub.add_parser("reports", help="list the report names")
    args = parser.parse_args(argv)

    if args.command == "reports":
        print("\n".join(report_names()))
        return 0

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"salesmart-{args.command}").getOrCreate()
    if args.command == "full-refresh":
        for row in jobs.full_refresh(spark, args.bronze, args.root, args.format).collect():
            print(f"{row.table_name}\t{row.rows}")
    else:
        getattr(reports, args.name)(spark, args.data_dir).write.mode("overwrite").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
