"""Reference SQL (DuckDB dialect) stating what each query returns.

Each ``<query>.sql`` file is a SELECT over the views ``posting_raw``,
``posting_refresh`` and ``csv_drop``.  It may use the shared common table
expressions of ``cleaning.sql``: ``std`` (raw rows with the 11 text fields
cleaned and the numbers and dates parsed) and ``clean`` (the deduplicated
clean postings with all derived columns).  The tests run these statements in
DuckDB and compare them with the Spark jobs.
"""

from __future__ import annotations

from importlib import resources

_HERE = resources.files(__name__)


def _text(name: str) -> str:
    return (_HERE / name).read_text(encoding="utf-8")


def statement(query: str) -> str:
    """The full DuckDB statement for ``query``: shared CTEs plus its SELECT."""
    body = _text(f"{query}.sql").strip().rstrip(";")
    return f"WITH {_text('cleaning.sql').strip()}\nSELECT * FROM (\n{body}\n) AS result"


def oracle_queries() -> dict[str, str]:
    names = sorted(p.name[:-4] for p in _HERE.iterdir()
                   if p.name.endswith(".sql") and p.name != "cleaning.sql")
    return {n: statement(n) for n in names}
