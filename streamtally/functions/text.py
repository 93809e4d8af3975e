"""Column expressions for text processing."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a maximal run of Unicode letters.
WORD_PATTERN = r"\p{L}+"
LINE_END_PATTERN = r"\r\n|\r|\n"
# Padding is any character from U+0000 to U+0020 (control characters and space).
PADDING_PATTERN = r"[\x00-\x20]"
_TRIM_PATTERN = rf"\A{PADDING_PATTERN}++|(?<!{PADDING_PATTERN}){PADDING_PATTERN}++\z"


def words(text: Column | str) -> Column:
    """Tokenize text into words, preserving order and case."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def first_word(text: Column | str) -> Column:
    """Return the first word of the text, or null if there is none."""
    return F.regexp_substr(text, F.lit(WORD_PATTERN))


def decode_utf8(content: Column | str) -> Column:
    """Decode bytes as UTF-8, replacing each invalid sequence with U+FFFD."""
    return F.make_valid_utf8(_cast_to_string(content))


def trim_padding(text: Column) -> Column:
    """Strip leading and trailing padding, skipping the slow regex if the text is already trimmed."""
    is_trimmed = (text >= "!") & (
        F.substring(text.cast("binary"), -1, 1) >= F.lit(b"!")
    )
    return F.when(is_trimmed, text).otherwise(F.regexp_replace(text, _TRIM_PATTERN, ""))


def is_blank(text: Column | str) -> Column:
    """Check whether the text is empty or contains only padding."""
    return is_full_match(text, f"{PADDING_PATTERN}*+")


def utf16_length(text: Column | str) -> Column:
    """Return the length in UTF-16 code units. Characters above U+FFFF count as two."""
    return F.shiftright(F.octet_length(F.encode(text, "UTF-16BE")).cast("long"), 1)


def is_full_match(text: Column | str, pattern: str) -> Column:
    """Check whether the Java regular expression matches the entire text."""
    return F.regexp_like(text, F.lit(rf"\A(?:{pattern})\z"))


def lines_of(text: Column) -> Column:
    """Split text into lines, ignoring one trailing newline. Empty text yields an empty array."""
    lines = F.split(
        F.regexp_replace(text, rf"(?:{LINE_END_PATTERN})\z", ""), LINE_END_PATTERN
    )
    return F.when(text == "", F.array()).otherwise(lines)


def escape_newlines(text: Column | str) -> Column:
    """Escape backslashes, carriage returns and line feeds."""
    for character, escape in (("\\", r"\\"), ("\r", r"\r"), ("\n", r"\n")):
        text = F.replace(text, F.lit(character), F.lit(escape))
    return text


def null_as_word(value: Column | str) -> Column:
    """Cast a value to string, replacing null with the literal ``"null"``."""
    return F.coalesce(_cast_to_string(value), F.lit("null"))


def format_record(fields: Mapping[str, Column]) -> Column:
    """Format a record as a single line: ``name: value, name: value``."""
    parts = (
        F.concat(F.lit(f"{name}: "), null_as_word(value))
        for name, value in fields.items()
    )
    return F.concat_ws(", ", *parts)


def _cast_to_string(value: Column | str) -> Column:
    return (F.col(value) if isinstance(value, str) else value).cast("string")
