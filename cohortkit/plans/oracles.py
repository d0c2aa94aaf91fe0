"""DuckDB SQL that states what the study's tables contain, used to test the Spark jobs.

``sql/cohort_views.sql`` derives the clean sheet, blocks and long tables from the raw
tables ``sheet_rows``, ``sheet_columns`` and ``kin_degrees``; each ``sql/<table>.sql`` is
the final query of one table over those views. The SQL is deliberately written in a
different way from the jobs (correlated lookups, plain window functions over whole
tables), as an independent statement of the same rules on small data.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def oracle_queries() -> dict[str, str]:
    """Table name -> complete DuckDB query over the raw tables."""
    views = (SQL_DIR / "cohort_views.sql").read_text() if (SQL_DIR / "cohort_views.sql").exists() else ""
    out = {}
    for path in sorted(SQL_DIR.glob("*.sql")):
        if path.stem == "cohort_views":
            continue
        out[path.stem] = views + "\n" + path.read_text()
    return out
