"""Reference SQL for the jobs, run by DuckDB over the same Parquet tables.

Each ``sql/<name>.sql`` file states in plain SQL what the job of the same name returns. Tests run
both and compare, so the Spark plan can change freely while the answer stays pinned.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    return resources.files("toonlake.plans").joinpath(f"sql/{name}.sql").read_text()


def reference_names() -> list[str]:
    folder = resources.files("toonlake.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
