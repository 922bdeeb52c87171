"""Parse JSON columns once per row. Parsing dominates the cost of jobs that read bronze."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgelake.functions.documents import VariantAccessor

# Spark's parser ignores trailing content after the first JSON value. To detect it, the input is parsed as
# `[TEXT, {"marker": {}}]`: the text is exactly one value when the marker appears in the second element.
_END_MARKER = "end_5f0c1b7e"

# The fast parser rejects long strings, long numbers and deep nesting, none of which can occur below this length.
# `from_json` accepts options that raise those limits; nesting depth is capped at what the JVM stack safely allows.
_MIN_REPARSE_LENGTH = 1000
_RELAXED_PARSER_LIMITS = {
    "maxStringLen": str(2**31 - 1),
    "maxNumLen": str(2**31 - 1),
    "maxNestingDepth": "1200",
}


def evaluate_once(expr: Column) -> Column:
    """Wrap `expr` in a generator so that predicate pushdown does not evaluate it a second time."""
    return F.explode(F.array(expr))


def _parse_json(text: Column) -> Column:
    suffix = f',{{"{_END_MARKER}":{{}}}}]'
    fallback = F.from_json(
        F.concat(F.lit('{"v":['), text, F.lit(suffix + "}")),
        "v variant",
        _RELAXED_PARSER_LIMITS,
    )["v"]
    is_long = F.octet_length(text) >= _MIN_REPARSE_LENGTH
    return F.coalesce(
        F.try_parse_json(F.concat(F.lit("["), text, F.lit(suffix))),
        F.when(is_long, fallback),
    )


def _is_single_json_value(col_name: str) -> Column:
    return VariantAccessor(F.col(col_name))[1][_END_MARKER].is_object()


def _validated_json(col_name: str) -> Column:
    return evaluate_once(F.when(_is_single_json_value(col_name), F.col(col_name)))


def json_root(col_name: str) -> VariantAccessor:
    """Return the root of the document that `with_parsed_json` stored in `col_name`."""
    return VariantAccessor(F.col(col_name))[0]


def with_parsed_json(df: DataFrame, col_name: str, text: Column) -> DataFrame:
    """Parse `text` into `col_name`, which is null unless the text is exactly one JSON value."""
    return df.withColumn(col_name, _parse_json(text)).withColumn(
        col_name, _validated_json(col_name)
    )


def payload() -> VariantAccessor:
    """Return the root of the payload parsed by `with_payload`."""
    return json_root("_payload")


def is_wrapped() -> Column:
    """Return whether `with_payload` found a double-encoded payload (JSON inside a JSON string)."""
    return F.col("_wrapped").isNotNull()


def unwrapped_text() -> Column:
    """Return the JSON text parsed by `with_payload`: `raw_payload`, or its decoded content if double-encoded."""
    return F.coalesce("_wrapped", "raw_payload")


@cache
def _payload_steps() -> tuple[tuple[str, Column], ...]:
    raw = F.col("raw_payload")
    return (
        ("_wrapped", F.when(~raw.startswith("{"), _parse_json(raw))),
        (
            "_wrapped",
            F.when(_is_single_json_value("_wrapped"), json_root("_wrapped").string()),
        ),
        ("_payload", _parse_json(unwrapped_text())),
        ("_payload", _validated_json("_payload")),
    )


def with_payload(bronze: DataFrame) -> DataFrame:
    """Parse `raw_payload` into helper columns, to be read with `payload()`.

    Older loads double-encoded each payload as a JSON string containing the JSON text. Those payloads are
    parsed a second time.
    """
    for col_name, expr in _payload_steps():
        bronze = bronze.withColumn(col_name, expr)
    return bronze
