"""Reference SQL for the exact analyses, kept beside the Spark plans.

Each ``sql/<name>.sql`` file states, in plain SQL over the tables as views
under their own names, what the analysis of that name returns. The test
suite runs it on an independent engine and compares the results.
"""

from __future__ import annotations

from importlib import resources


def reference_sql_names() -> list[str]:
    """Names of the analyses that have reference SQL."""
    folder = resources.files("stormlens.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))


def reference_sql(name: str) -> str:
    """The reference SQL of analysis ``name``."""
    return resources.files("stormlens.plans").joinpath("sql", f"{name}.sql").read_text()
