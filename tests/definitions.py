"""Build the DuckDB reference SQL used to verify the exact queries.

Each statement lives in the `sql` folder next to the code it describes. The statements are written for clarity, not
scale, and the tests compare every query with its reference. A statement may select from the source tables and from
other statements by name, and may extract `payload` fields with the `{text a.b}`, `{integer a}` or `{time a}` macros.
"""

import re
from pathlib import Path

import forgelake

_TEXT = "(json_value(payload, '$.PATH') ->> '$')"
_DAY = r"\d{4}-\d\d-\d\d"
_CLOCK = r"[T ]\d\d:\d\d(:\d\d(\.\d+)?)?"
_ZONE = r" ?(Z|UTC|[+-]\d\d(:?\d\d)?)"

_FIELDS = {
    "text": _TEXT,
    "integer": rf"if(regexp_full_match({_TEXT}, '[+-]?\d+'), try_cast({_TEXT} AS BIGINT), NULL)",
    "time": (
        f"CASE WHEN regexp_full_match({_TEXT}, '{_DAY}({_CLOCK})?') THEN try_cast({_TEXT} AS TIMESTAMP)"
        f" WHEN regexp_full_match({_TEXT}, '{_DAY}{_CLOCK}{_ZONE}')"
        f" THEN try_cast({_TEXT} AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END"
    ),
}


def _find_sql_files() -> dict[str, Path]:
    return {
        path.stem: path for path in Path(forgelake.__file__).parent.glob("*/sql/*.sql")
    }


def defined_names() -> set[str]:
    return set(_find_sql_files())


def build_full_query(statement: str) -> str:
    """Build a single query over the source tables from `statement`, inlining its dependencies as CTEs."""
    sql_files, ctes = _find_sql_files(), {}

    def add_dependencies(sql: str) -> None:
        for name in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql):
            if name in sql_files and name not in ctes:
                cte_sql = sql_files[name].read_text(encoding="utf-8")
                add_dependencies(cte_sql)
                ctes[name] = cte_sql

    add_dependencies(statement)
    ctes["result"] = statement
    query = (
        "WITH "
        + ",\n".join(f"{name} AS (\n{sql}\n)" for name, sql in ctes.items())
        + "\nSELECT * FROM result"
    )
    return re.sub(
        r"\{(text|integer|time) (\S+)\}",
        lambda match: _FIELDS[match[1]].replace("PATH", match[2]),
        query,
    )


def definition(name: str) -> str:
    """Return the complete reference SQL for the query `name`."""
    return build_full_query(_find_sql_files()[name].read_text(encoding="utf-8"))
