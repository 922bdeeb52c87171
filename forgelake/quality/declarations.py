"""Parse user-defined column checks from YAML files. See `extra_checks.yml` for all supported syntax."""

import re
from collections.abc import Iterable, Iterator
from pathlib import Path

from forgelake.quality.checks import (
    AcceptedValues,
    Check,
    NotNull,
    Relationships,
    Unique,
)

EXTRA_CHECKS = Path(__file__).with_name("extra_checks.yml")


class DeclarationError(ValueError):
    """Raised when a check declaration file is malformed."""


def read_declarations(paths: Iterable[str | Path]) -> list[Check]:
    """Load and deduplicate the checks declared under `models` and `sources[].tables` in the given files."""
    import yaml

    checks = []
    for path in paths:
        try:
            checks += _parse_checks(
                yaml.safe_load(Path(path).read_text(encoding="utf-8")) or {}
            )
        except (
            yaml.YAMLError,
            AttributeError,
            LookupError,
            TypeError,
            ValueError,
        ) as error:
            raise DeclarationError(
                f"Cannot read the checks in {path}: {error!r}"
            ) from error
    return list(dict.fromkeys(checks))


def _parse_checks(document: dict) -> Iterator[Check]:
    source_tables = [
        table
        for source in document.get("sources") or ()
        for table in source.get("tables") or ()
    ]
    for table in [*(document.get("models") or ()), *source_tables]:
        for column in table.get("columns") or ():
            for test in column.get("tests") or column.get("data_tests") or ():
                [(check_type, config)] = (
                    [(test, None)] if isinstance(test, str) else test.items()
                )
                yield _build_check(
                    check_type,
                    table["name"],
                    column["name"],
                    (config or {}).get("arguments", config),
                )


def _build_check(
    check_type: str, table: str, column: str, config: dict | None
) -> Check:
    if check_type == AcceptedValues.name:
        values = (
            str(value).lower() if isinstance(value, bool) else str(value)
            for value in config["values"]
        )
        return AcceptedValues(table, column, tuple(values))
    if check_type == Relationships.name:
        # The parent can be a bare table name, `ref('name')` or `source('layer', 'name')`.
        return Relationships(
            table, column, re.findall(r"\w+", config["to"])[-1], config["field"]
        )
    return {Unique.name: Unique, NotNull.name: NotNull}[check_type](table, column)
