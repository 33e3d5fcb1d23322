"""Reference DuckDB queries for the jobs whose output is exactly specified.

They use whole-table windows and so do not scale, but they are short enough to review manually. The tests
compare each job's output with its reference query.
"""

from __future__ import annotations

import re
from importlib.resources import files


def load_statement(name: str) -> str:
    """Load ``<name>.sql``, replacing each ``${part}`` placeholder with the shared fragment ``_<part>.sql``."""
    template = files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(
        r"\$\{(\w+)\}", lambda match: load_statement(f"_{match[1]}").strip(), template
    )


def list_statement_names() -> list[str]:
    file_names = (entry.name for entry in files(__name__).iterdir())
    return sorted(
        name.removesuffix(".sql")
        for name in file_names
        if name.endswith(".sql") and not name.startswith("_")
    )
