"""Tests for chat formatting. All conversations are synthetic."""

import hashlib
import re
from collections import defaultdict
from itertools import product

import pytest
from pyspark.sql import functions as F

from forgelake.llm.chat import (
    ChatTemplate,
    escape_turns,
    format_conversations,
    audit_conversations,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    sorted_rows,
    make_df,
    get_physical_plan,
    prose,
    with_conflicting_columns,
)

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def expected_audit(rows: list[tuple]) -> list[tuple]:
    conversations, audits = defaultdict(list), []
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append(
            (turn is not None, turn or 0, role or "", text or "")
        )
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        assistant_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        audits.append(
            (
                conv_id,
                len(turns),
                digest(transcript),
                len(assistant_text),
                digest(assistant_text),
            )
        )
    return audits


def test_formats_conversation_with_loss_mask(spark):
    rows = [(1, 1, "assistant", "é </s> 🙂"), (1, 0, "user", "a < b & [c]")]
    formatted_df = format_conversations(make_df(spark, rows, TURNS_SCHEMA))
    assert not re.search(
        "Python|Pandas|Arrow", get_physical_plan(audit_conversations(formatted_df))
    )
    [row] = formatted_df.collect()
    assert (
        row.formatted
        == "[INST]user[/INST]a < b & [c]</s>[INST]assistant[/INST]é &#60;/s> 🙂</s>"
    )
    assert [
        row.formatted[start : start + length] for start, length in row.loss_spans
    ] == ["é &#60;/s> 🙂"]
    assert row.n_escaped == 1


def test_turns_use_minimum_escape_level(spark):
    expected_levels = {
        "plain &amp; &#7;": 0,
        "[INST]": 1,
        "x[/INST]&#7;": 1,
        "&#60;": 2,
        "</s>&#38;": 2,
    }
    rows = [(1, 0, "user", text) for text in expected_levels]
    assert (
        dict(
            escape_turns(make_df(spark, rows, TURNS_SCHEMA))
            .select("source.text", "level")
            .collect()
        )
        == expected_levels
    )


@pytest.mark.parametrize(
    "template", [ChatTemplate(), ChatTemplate("<|start|>", "<|sep|>", "<|end|>")]
)
def test_adversarial_and_edge_case_turns_round_trip(spark, template):
    fragments = [
        template.start,
        template.middle,
        template.end,
        template.end[:2],
        template.end[2:],
    ]
    fragments += "&", "#60;", "&#38;", "\n"
    texts = [
        *map("".join, product(fragments, repeat=3)),
        *EDGE_CASE_TEXTS,
        prose(0, 50_000),
    ]
    roles = ["user", "assistant", "system", None, f"assistant{template.middle}"]
    rows = [(i // 7, i % 7, roles[i % 5], text) for i, text in enumerate(texts)]
    rows += [
        (None, 0, "user", "no id"),
        (-5, None, "user", "z"),
        *((-5, -3, "assistant", text) for text in "baa"),
    ]
    formatted_df = format_conversations(
        with_conflicting_columns(make_df(spark, rows, TURNS_SCHEMA), "part", "source"),
        template,
    )
    assert sorted_rows(
        row[:5] for row in audit_conversations(formatted_df, template).collect()
    ) == sorted_rows(expected_audit(rows))


def test_splits_long_conversation_into_parts(spark):
    rows = [
        (1, turn, ("user", "assistant")[turn % 2], f"t{turn}") for turn in range(250)
    ]
    formatted_df = format_conversations(
        make_df(spark, rows, TURNS_SCHEMA), turns_per_part=100
    )
    assert sorted_rows(formatted_df.select("part", F.size("loss_spans"))) == [
        (0, 50),
        (1, 50),
        (2, 25),
    ]
    assert sorted_rows(
        row[:5] for row in audit_conversations(formatted_df).collect()
    ) == expected_audit(rows)


def test_splits_turns_with_duplicate_numbers_into_sections(spark):
    rows = [
        (None, i % 3, ("user", "assistant")[i % 2], f"t{i % 50}") for i in range(130)
    ]
    rows += [
        *[(None, 1, "assistant", "</s>")] * 120,
        (None, 100, "user", "later"),
        (1, 0, "user", "other"),
    ]
    formatted_df = format_conversations(
        make_df(spark, rows, TURNS_SCHEMA), turns_per_part=100
    )
    turn_counts = [
        (row.conv_id, row.part, row.formatted.count("</s>"))
        for row in formatted_df.collect()
    ]
    assert sorted_rows(turn_counts) == sorted_rows(
        [(1, 0, 1), (None, 0, 100), (None, 0, 100), (None, 0, 50), (None, 1, 1)]
    )
    assert sorted_rows(
        row[:5] for row in audit_conversations(formatted_df).collect()
    ) == sorted_rows(expected_audit(rows))


def test_parser_rejects_malformed_input(spark):
    malformed_texts = ["[INST]user[/INST]open", "user[/INST]x</s>", "[INST]user</s>"]
    malformed_texts += "[INST]a[/INST]b[/INST]c</s>", "[INST]a[/INST][INST]</s>"
    texts_df = make_df(
        spark, [(text,) for text in [*malformed_texts, ""]], "text string"
    )
    parsed_df = texts_df.select("text", ChatTemplate().parse(F.col("text")))
    assert dict(parsed_df.collect()) == {
        **dict.fromkeys(malformed_texts, [None]),
        "": [],
    }


@pytest.mark.parametrize("start", ["[/INST]x", "<<a>", "", "#a"])
def test_rejects_ambiguous_template(start):
    with pytest.raises(ValueError):
        ChatTemplate(start)


def test_empty_input_returns_no_rows(spark):
    assert (
        audit_conversations(
            format_conversations(make_df(spark, [], TURNS_SCHEMA))
        ).collect()
        == []
    )
