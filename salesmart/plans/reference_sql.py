"""DuckDB reference SQL for the reports, one ``.sql`` file per report in ``sql/``.

Each file states what its report returns over the landed tables registered
as views (``invoice_lines``, ``invoice_csv``, ``segment_centres``).  The tests
run the SQL in DuckDB and compare the rows with the Spark report.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def _load() -> dict[str, str]:
    out = {}
    for p in sorted(SQL_DIR.glob("*.sql")):
        if not p.name.startswith("_"):
            out[p.stem] = p.read_text()
    return out


REFERENCE_SQL = _load()
