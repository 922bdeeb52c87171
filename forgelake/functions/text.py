"""Previews, keys and defaults for text columns."""

import re
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maps lowercase Latin letters with an accent or stroke to the ASCII base letter in their Unicode name.
_ASCII_FOLDING_MAP = {
    letter: named[1].lower()
    for letter in map(chr, range(0xC0, 0x250))
    if (named := re.match(r"LATIN SMALL LETTER (\w) WITH", unicodedata.name(letter)))
}


def text_length(text: Column | str) -> Column:
    """Return the text length in Unicode code points."""
    return F.length(text).cast("long")


def text_preview(text: Column, max_length: int, suffix: str = "") -> Column:
    """Return the first `max_length` characters, appending `suffix` if the text was truncated."""
    truncated = F.concat(F.substring(text, 1, max_length), F.lit(suffix))
    return F.when(F.length(text) > max_length, truncated).otherwise(text)


def surrogate_key(natural_key: Column | str) -> Column:
    """Return the MD5 hex digest of `natural_key` as a surrogate key that is stable across builds."""
    return F.md5(natural_key)


def coalesce_with_default(*columns: Column, default: str) -> Column:
    """Return the first non-null value, or `default` if all are null. Empty strings are not treated as null."""
    return F.coalesce(*columns, F.lit(default))


def is_bot(name: Column) -> Column:
    return name.endswith("[bot]")


def plain_lower(text: Column) -> Column:
    """Lowercase the text and strip accents, handling both precomposed characters and combining marks."""
    folded = F.translate(
        F.lower(text), "".join(_ASCII_FOLDING_MAP), "".join(_ASCII_FOLDING_MAP.values())
    )
    return F.regexp_replace(folded, r"\p{M}", "")
