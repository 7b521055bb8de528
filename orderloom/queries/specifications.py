"""Reference SQL for verifying query results with DuckDB.

Each template in `sql/` reads the source tables by name. `$as_of` expands to the reporting date,
`{{other}}` inlines another file as a subquery, and `{{other - 7}}` does so as of 7 days earlier.
"""

from __future__ import annotations

import re
from datetime import date, timedelta
from importlib.resources import files

from orderloom.rules import DEFAULT_RULES

_INCLUDE_PATTERN = re.compile(r"\{\{(\w+)(?: - (\d+))?\}\}")


def render_specification(name: str, as_of: date = DEFAULT_RULES.as_of) -> str:
    """Render the named query as a self-contained DuckDB statement that assumes the default rules."""

    def render_include(match: re.Match) -> str:
        return f"(\n{render_specification(match[1], as_of - timedelta(int(match[2] or 0)))})"

    template = (files(__package__) / "sql" / f"{name}.sql").read_text(encoding="utf-8")
    return _INCLUDE_PATTERN.sub(render_include, template).replace(
        "$as_of", f"DATE '{as_of}'"
    )
