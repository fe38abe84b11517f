"""Load data quality rules from a YAML file."""

from dataclasses import dataclass
from pathlib import Path

import yaml

from ridelake.schemas import BRONZE

NULL, UNIQUE, COUNT = "null", "unique", "count"

_ROOT_KEY = "data_quality_checks"
_CHECK_KIND_BY_SECTION = {
    "null_checks": NULL,
    "unique_checks": UNIQUE,
    "count_checks": COUNT,
}


class RuleError(ValueError):
    """Raised when a rule is malformed or references a table or column that doesn't exist."""


@dataclass(frozen=True)
class Check:
    """A quality check on a single column, or on a whole table for the ``count`` kind. Names are lowercase."""

    kind: str
    table: str
    column: str | None = None
    threshold: int = 0
    layer: str = BRONZE


def load_checks(rules_file: str | Path) -> list[Check]:
    """Return the deduplicated checks defined in a rules file."""
    return parse_checks(Path(rules_file).read_text(encoding="utf-8"))


def parse_checks(yaml_text: str) -> list[Check]:
    """Parse YAML into deduplicated checks. Sections are optional; unknown ones raise so typos can't pass silently."""
    document = yaml.safe_load(yaml_text)
    if not isinstance(document, dict) or _ROOT_KEY not in document:
        raise RuleError(f"rules must stand under the key {_ROOT_KEY}")
    sections = document[_ROOT_KEY] or {}
    if unknown_sections := sections.keys() - _CHECK_KIND_BY_SECTION.keys():
        raise RuleError(f"unknown rule sections {sorted(unknown_sections)}")
    checks = [
        check
        for name, kind in _CHECK_KIND_BY_SECTION.items()
        for rule in sections.get(name) or []
        for check in _expand_rule(kind, rule)
    ]
    return list(dict.fromkeys(checks))


def _expand_rule(kind: str, rule: object) -> list[Check]:
    match rule:
        case {"table": str(table_ref), "min_count": int(threshold)} if kind == COUNT:
            columns = [None]
        case {"table": str(table_ref), "columns": list(column_names)} if kind != COUNT:
            columns, threshold = [str(column).lower() for column in column_names], 0
        case _:
            raise RuleError(f"malformed {kind} rule: {rule!r}")
    layer, _, table = table_ref.lower().rpartition(".")
    return [
        Check(kind, table, column, threshold, layer or BRONZE) for column in columns
    ]
