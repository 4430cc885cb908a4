"""Reference SQL (DuckDB dialect) stating what each query returns.

Each ``<query>.sql`` selects from the derived tables of ``common_tables.sql``
(province dimension, positions, classified records, facts), which restate the
record rules in SQL independently of the Spark expressions. The stored tables
are expected as views named ``recharge_log``, ``province_lines``,
``offset_ledger``, ``counter_store`` and ``hour_ranking``. Tests run these
statements with DuckDB and compare the rows with the Spark jobs.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent
_COMMON = "common_tables.sql"


def reference_sql(name: str) -> str:
    """The full statement for query ``name``: shared tables, then the query's own SELECT."""
    common = (_HERE / _COMMON).read_text(encoding="utf-8").strip()
    body = (_HERE / f"{name}.sql").read_text(encoding="utf-8").strip()
    if body[:5].upper() == "WITH ":
        return f"WITH {common},\n{body[5:]}"
    return f"WITH {common}\n{body}"


def oracle_queries() -> dict[str, str]:
    """Every query that has a reference statement, by name."""
    return {
        p.stem: reference_sql(p.stem)
        for p in sorted(_HERE.glob("*.sql"))
        if p.name != _COMMON
    }
