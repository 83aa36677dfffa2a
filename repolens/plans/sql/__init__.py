"""Reference SQL (DuckDB) stating what the commit-log queries return.

Each ``<name>.sql`` file is a query over the raw tables ``log_lines``,
``tracker_items`` and ``landed_files`` registered as views. It may use the
shared definitions in ``commits.sql`` (the parsed ``commits`` and their
flattened ``changes``), which :func:`reference_sql` puts in front of it. The
test suite runs both this SQL and the Spark jobs and compares the rows.
"""

from __future__ import annotations

import os

_HERE = os.path.dirname(os.path.abspath(__file__))


def _read(name: str) -> str:
    with open(os.path.join(_HERE, f"{name}.sql"), encoding="utf-8") as f:
        return f.read()


def available() -> list[str]:
    """Names of the queries that have reference SQL."""
    return sorted(n[:-4] for n in os.listdir(_HERE) if n.endswith(".sql") and n != "commits.sql")


def reference_sql(name: str) -> str:
    """The complete DuckDB statement for query ``name``."""
    body = _read(name).strip().rstrip(";")
    return f"WITH {_read('commits').strip()}\nSELECT * FROM (\n{body}\n) AS result"
