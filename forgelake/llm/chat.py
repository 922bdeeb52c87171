"""Chat formatting for training data with round-trip validation, using only DataFrame functions.

    conversation := turn*
    turn         := start field middle field end       (the role, then the text)
    field        := any text without a delimiter, where `&#N;` encodes `&` or the first character of a delimiter

Each turn is rendered, parsed and compared with its source. Each mismatch raises the escape level: first delimiters
are escaped, then also text that looks like an escape sequence. Content with no conflicts is left unchanged.
"""

import re
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgelake.llm.rows import join_results, rank_in_ranges
from forgelake.scratch import materialize

_ESCAPE = "&"
_ESCAPE_LEVELS = 3


def _to_char_entity(character: str) -> str:
    return f"{_ESCAPE}#{ord(character)};"


@dataclass(frozen=True)
class ChatTemplate:
    """The three delimiters used to render and parse a turn."""

    start: str = "[INST]"
    middle: str = "[/INST]"
    end: str = "</s>"

    def __post_init__(self):
        delimiters = astuple(self)
        first_chars = self._initials()
        inner_chars = (
            "".join(delimiter[1:] for delimiter in delimiters) + "&#0123456789;"
        )
        has_prefix_conflict = sum(
            a.startswith(b) for a in delimiters for b in delimiters
        ) > len(delimiters)
        if has_prefix_conflict or any(
            character in inner_chars for character in first_chars
        ):
            raise ValueError(
                "No marker may begin another, or begin with a character found inside a marker or escape."
            )

    def _initials(self) -> list[str]:
        return sorted({delimiter[:1] for delimiter in astuple(self)})

    def escape(self, field: Column, level: int) -> Column:
        """Escape `field`. Level 0 is a no-op, 1 escapes delimiters, and 2 escapes literal `&#` and then delimiters."""
        if level > 1:
            field = F.replace(
                field, F.lit(f"{_ESCAPE}#"), F.lit(f"{_to_char_entity(_ESCAPE)}#")
            )
        for delimiter in astuple(self) if level else ():
            field = F.replace(
                field,
                F.lit(delimiter),
                F.lit(_to_char_entity(delimiter[0]) + delimiter[1:]),
            )
        return field

    def unescape(self, field: Column) -> Column:
        for character in [*self._initials(), _ESCAPE]:
            field = F.replace(
                field, F.lit(_to_char_entity(character)), F.lit(character)
            )
        return field

    def render(self, role: Column, text: Column) -> Column:
        return F.concat(
            F.lit(self.start), role, F.lit(self.middle), text, F.lit(self.end)
        )

    def parse(self, formatted: Column) -> Column:
        """Parse `formatted` into an array of unescaped `(role, text)` turns. Malformed turns become null."""

        def parse_turn(fields: Column) -> Column:
            header, text = F.get(fields, 0), F.get(fields, 1)
            role = F.substr(header, F.lit(len(self.start) + 1))
            has_no_nested_start = ~role.contains(self.start) & ~text.contains(
                self.start
            )
            parsed = F.struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )
            return F.when(
                (F.size(fields) == 2)
                & header.startswith(self.start)
                & has_no_nested_start,
                parsed,
            )

        # If the final end delimiter is missing, append extra middle delimiters so the last turn parses as malformed.
        stripped = F.substr(formatted, F.lit(1), F.length(formatted) - len(self.end))
        body = F.when(formatted.endswith(self.end), stripped).otherwise(
            F.concat(formatted, F.lit(2 * self.middle))
        )
        fields = F.transform(
            F.split(body, re.escape(self.end)),
            lambda turn: F.split(turn, re.escape(self.middle)),
        )
        return F.when(formatted == "", F.array()).otherwise(
            F.transform(fields, parse_turn)
        )


def escape_turns(
    turns: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Return `conv_id`, `turn`, `source`, and the `role` and `text` escaped at the lowest `level` that round-trips."""
    source = F.struct(
        *(
            F.coalesce(F.make_valid_utf8(name), F.lit("")).alias(name)
            for name in ("role", "text")
        )
    )
    df = turns.select("conv_id", "turn", source.alias("source")).select(
        "*", "source.*", F.lit(0).alias("level")
    )
    round_trips = template.parse(
        template.render(F.col("role"), F.col("text"))
    ).eqNullSafe(F.array("source"))
    for level in range(1, _ESCAPE_LEVELS):
        escaped = {
            name: template.escape(F.col("source")[name], level)
            for name in ("role", "text")
        }
        escaped["level"] = F.lit(level)
        updates = {
            name: F.when(F.col("ok"), F.col(name)).otherwise(value)
            for name, value in escaped.items()
        }
        df = df.withColumn("ok", round_trips).withColumns(updates)
    return df.drop("ok")


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    loss_role: str = "assistant",
    turns_per_part: int = 1024,
) -> DataFrame:
    """Render `(conv_id, turn, role, text)` rows as `formatted` and `loss_spans` per `conv_id`, `part` and `section`.

    `loss_spans` holds the zero-based `start` and `length`, in code points, of each text from `loss_role`, and
    `n_escaped` counts the turns that needed escaping. Each row holds at most `turns_per_part` turns: conversations
    are split into `part`s by turn number, and parts that overflow due to duplicate turn numbers are split into
    `section`s. Concatenating the rows in that order gives the full conversation. Each output row is parsed again
    in full, and the job fails if the result differs from its source.

    Turns are ordered by number (nulls first), then by role and text, and duplicate rows are kept. A null role or
    text is treated as empty, and text length is unlimited. Rows with a null id form one conversation. Other columns
    are ignored, and empty input produces empty output.
    """
    sorted_turns = F.sort_array(
        F.collect_list(F.struct("turn", "source", "role", "text", "level"))
    )
    sectioned_turns = _assign_sections(escape_turns(turns, template), turns_per_part)
    parts = sectioned_turns.groupBy("conv_id", "part", "section").agg(
        sorted_turns.alias("turns")
    )
    rendered_turns = F.transform(
        "turns", lambda turn: template.render(turn.role, turn.text)
    )
    rendered = parts.withColumn("whole", F.array_join(rendered_turns, ""))

    def accumulate_spans(acc: Column, turn: Column) -> Column:
        start = (
            acc.position
            + len(template.start)
            + F.length(turn.role)
            + len(template.middle)
        )
        span = F.struct(start.alias("start"), F.length(turn.text).alias("length"))
        spans = F.when(
            turn.source.role == loss_role, F.array_append(acc.spans, span)
        ).otherwise(acc.spans)
        return F.struct(
            (start + F.length(turn.text) + len(template.end)).alias("position"),
            spans.alias("spans"),
        )

    empty_spans = F.array().cast("array<struct<start: int, length: int>>")
    initial_acc = F.struct(F.lit(0).alias("position"), empty_spans.alias("spans"))
    round_trips = template.parse(F.col("whole")).eqNullSafe(F.col("turns.source"))
    round_trip_error = F.raise_error(
        F.concat_ws(" ", F.lit("This conversation does not parse back:"), "conv_id")
    )
    return rendered.select(
        "conv_id",
        "part",
        "section",
        F.when(round_trips, F.col("whole"))
        .otherwise(round_trip_error)
        .alias("formatted"),
        F.aggregate(
            "turns", initial_acc, accumulate_spans, lambda acc: acc.spans
        ).alias("loss_spans"),
        F.size(F.array_remove("turns.level", 0)).cast("long").alias("n_escaped"),
    )


def _assign_sections(turns: DataFrame, turns_per_part: int) -> DataFrame:
    """Add `part` and `section` columns. Rows are counted per part first, so only oversized parts need ranking."""
    part = F.floor(F.col("turn").cast("decimal(20)") / turns_per_part).cast("long")
    df = turns.withColumns(
        {
            "part": part,
            "section": F.lit(0).cast("long"),
            "place": F.struct("conv_id", part),
        }
    )
    oversized = materialize(
        df.groupBy("place").count().filter(F.col("count") > turns_per_part)
    )
    if oversized.isEmpty():
        return df
    ranked = rank_in_ranges(
        join_results(df, oversized, "place", "left_semi", loads=oversized),
        "place",
        "turn",
        "source",
    )
    split_parts = ranked.withColumn(
        "section", F.expr(f"rank div {int(turns_per_part)}")
    ).select(df.columns)
    return split_parts.unionByName(
        join_results(df, oversized, "place", "left_anti", loads=oversized)
    )


def audit_conversations(
    formatted: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Compute audit counts and checksums from the formatted text and loss mask alone, one row per conversation.

    `turns_sha256` hashes every parsed role and text, each followed by a newline. `loss_chars` and `loss_sha256`
    cover the unescaped text in the loss spans. SHA-256 digests cannot be merged across parts, so unlike formatting,
    auditing requires each conversation to fit in a single row.
    """
    text, newline = F.col("formatted"), F.lit("\n")
    span_texts = F.transform(
        "loss_spans",
        lambda span: template.unescape(F.substr(text, span.start + 1, span["length"])),
    )
    parts = formatted.withColumn("turns", template.parse(text)).select(
        "conv_id",
        "part",
        "section",
        "n_escaped",
        F.size("turns").alias("n_turns"),
        F.length(text).alias("formatted_chars"),
        F.array_join(
            F.transform(
                "turns", lambda turn: F.concat(turn.role, newline, turn.text, newline)
            ),
            "",
        ).alias("spoken"),
        F.array_join(span_texts, "").alias("trained"),
    )
    sums = (
        F.sum(name).alias(name) for name in ("n_turns", "formatted_chars", "n_escaped")
    )
    sorted_parts = F.sort_array(
        F.collect_list(F.struct("part", "section", "spoken", "trained"))
    )
    conversations = parts.groupBy("conv_id").agg(*sums, sorted_parts.alias("parts"))
    loss_text = F.array_join("parts.trained", "")
    return conversations.select(
        "conv_id",
        "n_turns",
        F.sha2(F.array_join("parts.spoken", ""), 256).alias("turns_sha256"),
        F.length(loss_text).cast("long").alias("loss_chars"),
        F.sha2(loss_text, 256).alias("loss_sha256"),
        "formatted_chars",
        "n_escaped",
    )
