"""Reference SQL for the jobs, in DuckDB's dialect, over the input tables registered as views.

Each file states what one job returns in plain relational terms, independently of the Spark
plan, and serves as a test of it.  Files may read the relation ``clean_incidents``, which
:func:`reference_sql` supplies from ``clean_incidents.sql``.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent


def names() -> list[str]:
    return sorted(p.stem for p in HERE.glob("*.sql"))


def reference_sql(name: str) -> str:
    """The complete SQL text for the job ``name``."""
    text = (HERE / f"{name}.sql").read_text()
    if name == "clean_incidents":
        return text
    clean = (HERE / "clean_incidents.sql").read_text()
    return f"WITH clean_incidents AS (\n{clean}\n)\nSELECT * FROM (\n{text}\n)"
