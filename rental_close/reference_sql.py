"""Reference SQL kept beside the jobs: plain SQL that states what a job returns.

Each ``<name>.sql`` file sits in the package folder of the job it describes and
reads the input tables by their names. Tests run it on DuckDB over the same
Parquet tables and compare the answers with the Spark job's.
"""

from __future__ import annotations

from pathlib import Path

_ROOT = Path(__file__).resolve().parent


def reference_sql_files() -> dict[str, Path]:
    """Every reference SQL file of the package, by job name."""
    return {p.stem: p for p in sorted(_ROOT.rglob("*.sql"))}


def reference_sql(name: str) -> str:
    """The reference SQL text of job ``name``."""
    return reference_sql_files()[name].read_text(encoding="utf-8")
