"""Load the reference SQL definitions (DuckDB dialect) from each package's ``sql`` directory.

They specify each job's expected output without regard to scale, and the tests compare job results against them.
"""

import re
from pathlib import Path

_INCLUDE_PATTERN = re.compile(r"\$\{(\w+)\}")


def load_sql_definition(name: str) -> str:
    """Load ``<name>.sql`` as a self-contained statement, with its includes expanded."""
    matches = list(Path(__file__).parent.glob(f"*/sql/{name}.sql"))
    if len(matches) != 1:
        raise LookupError(
            f"expected one SQL definition named {name!r}, found {len(matches)}"
        )
    return expand_includes(matches[0].read_text(encoding="utf-8"))


def expand_includes(sql: str) -> str:
    """Replace each ``${name}`` placeholder with the named SQL definition, in parentheses."""
    return _INCLUDE_PATTERN.sub(
        lambda match: f"(\n{load_sql_definition(match[1])})", sql
    )
