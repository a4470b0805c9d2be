"""Brute-force DuckDB SQL reference implementations of the jobs, used as test oracles.

Statements refer to the input tables by name. A `{{name}}` placeholder expands to the statement in
`name.sql`, as a subquery.
"""

from __future__ import annotations

import re
from importlib.resources import files


def load_statement(name: str) -> str:
    """Load the statement in `<name>.sql`, recursively expanding its placeholders."""
    template = files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{load_statement(match[1])})", template
    )
