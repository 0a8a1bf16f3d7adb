"""Reference SQL for DuckDB stating what each report returns.

Each ``sql/<name>.sql`` holds the final part of one query; ``sql/base.sql``
holds the shared definitions (distinct records, parsed actions, distinct
receipts, the offset snapshot) that every query starts from. The tests run
these against the same tables and compare with the Spark jobs.
"""

from __future__ import annotations

from importlib import resources

_SQL = resources.files("tidemark.plans") / "sql"


def reference_names() -> list[str]:
    """Names of the jobs that have reference SQL."""
    return sorted(p.name[:-4] for p in _SQL.iterdir()
                  if p.name.endswith(".sql") and p.name != "base.sql")


def reference_sql(name: str) -> str:
    """Complete DuckDB SQL for job ``name``."""
    body = (_SQL / f"{name}.sql").read_text().strip()
    base = (_SQL / "base.sql").read_text().strip()
    return f"{base}\n{body}"
