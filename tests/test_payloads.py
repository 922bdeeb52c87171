"""Tests for JSON parsing against Python's `json` module, using synthetic payloads, many deliberately malformed."""

import json

from hypothesis import given, settings
from hypothesis import strategies as st

from forgelake.operators.payloads import is_wrapped, payload, with_payload
from tests.odd_rows import INVALID_PAYLOADS
from tests.support import make_bronze_df, make_bronze_row, collect_rows

JSON_TYPE_NAMES = {
    dict: "object",
    list: "array",
    str: "string",
    int: "number",
    bool: "boolean",
    type(None): "null",
}

JSON_SCALARS = (
    st.none()
    | st.booleans()
    | st.integers(-(2**70), 2**70)
    | st.text(max_size=8)
    | st.just("[{}]")
)
JSON_VALUES = st.recursive(
    JSON_SCALARS,
    lambda inner: st.lists(inner, max_size=3)
    | st.dictionaries(st.text(max_size=3), inner, max_size=3),
)


def read(spark, payloads, *columns) -> list[tuple]:
    bronze_df = make_bronze_df(
        spark, [make_bronze_row("a/b", "2024-01-01", text) for text in payloads]
    )
    return collect_rows(with_payload(bronze_df).select(*columns))


def is_json(text: str) -> bool:
    """Check for valid JSON. `parse_constant=int` rejects the non-standard `NaN` and `Infinity` that Python accepts."""
    try:
        value = json.loads(text, parse_constant=int)
        if isinstance(value, str):
            json.loads(value, parse_constant=int)
    except ValueError:
        return False
    return True


def serialize_scalar(value) -> str | None:
    if isinstance(value, str):
        return value
    return (
        None if value is None or isinstance(value, (dict, list)) else json.dumps(value)
    )


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(st.lists(st.tuples(JSON_VALUES, st.booleans()), min_size=20, max_size=20))
def test_parsed_values_match_python_json_parser(spark, cases):
    encoded = [json.dumps({"a": {"b": value}}) for value, _ in cases]
    payloads = [
        json.dumps(text) if double_encode else text
        for text, (_, double_encode) in zip(encoded, cases)
    ]
    field = payload()["a.b"]
    actual = read(
        spark,
        payloads,
        is_wrapped(),
        field.kind(),
        field.text(),
        field.length(),
        field.serialized(),
    )
    assert [(*row[:-1], json.loads(row[-1])) for row in actual] == [
        (
            double_encode,
            JSON_TYPE_NAMES[type(value)],
            serialize_scalar(value),
            len(value) if isinstance(value, list) else None,
            value,
        )
        for value, double_encode in cases
    ]


def test_valid_payload_must_be_a_single_complete_json_value(spark):
    document = json.dumps(
        {"sha": "a", "parents": [{"sha": "b"}], "message": 'say "hi" \\ ]}'}
    )
    fragments = [
        text[:end]
        for text in (document, json.dumps(document))
        for end in range(len(text) + 1)
    ]
    fragments += [document[start:] for start in range(len(document))]
    payloads = [
        *INVALID_PAYLOADS,
        *fragments,
        f" \n{document}\t",
        "NaN",
        "[1,]",
        "01",
        '{"a": "line\nbreak"}',
    ]
    assert dict(zip(payloads, read(spark, payloads, payload().is_valid()))) == {
        text: (is_json(text),) for text in payloads
    }


def test_integer_parsing_accepts_quoted_values_and_rejects_decimals(spark):
    cases = {"7": 7, '"7"': 7, '"+7"': 7, str(2**53 + 1): 2**53 + 1}
    cases |= dict.fromkeys(
        ("7.0", "7.5", "7e0", '"7.0"', str(2**63), "true", "[7]", "null")
    )
    actual = read(
        spark, [f'{{"id": {literal}}}' for literal in cases], payload()["id"].integer()
    )
    assert [value for (value,) in actual] == list(cases.values())


def test_paths_traverse_only_objects_and_are_case_sensitive(spark):
    account = {"login": "ann"}
    payloads = [
        {"user": account},
        {"user": [account]},
        {"user": "ann"},
        {"User": account},
    ]
    assert read(spark, payloads, payload()["user.login"].text()) == [
        ("ann",),
        (None,),
        (None,),
        (None,),
    ]


def test_scalar_accessors_return_null_at_max_nesting_depth(spark):
    payloads = [
        '{"id": %s}' % (opening * 1190 + "1" + closing * 1190)
        for opening, closing in ("[]", ('{"a":', "}"))
    ]
    field = payload()["id"]
    # Force a shuffle, or Spark would evaluate the literal rows during planning, on a different thread's stack.
    bronze_df = make_bronze_df(
        spark, [make_bronze_row("a/b", "2024-01-01", text) for text in payloads]
    ).repartition(1)
    actual = collect_rows(
        with_payload(bronze_df).select(
            field.kind(), field.integer(), field.text(), field.time()
        )
    )
    assert sorted(actual) == [("array", None, None, None), ("object", None, None, None)]
