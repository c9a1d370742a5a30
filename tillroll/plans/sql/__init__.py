"""Reference SQL (DuckDB dialect) stating what several analyses return.

Each file is named after the analysis it checks and reads the stored tables
as views named retail_lines, extract_rows and line_feed. Ratios are rounded
with scaled integers because DuckDB divides decimals as doubles.
"""

from __future__ import annotations

from importlib import resources


def names() -> list[str]:
    """Analyses that have reference SQL."""
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))


def text(name: str) -> str:
    """The reference SQL of one analysis."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
