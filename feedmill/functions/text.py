"""Whitespace trimming, null placeholder handling and ASCII transliteration."""

from __future__ import annotations

import re
import unicodedata

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    length,
    lit,
    octet_length,
    regexp_count,
    regexp_replace,
    replace,
    translate,
    when,
)

WHITESPACE = " \t\r\n"

# Placeholders that vendors use for missing values, matched case-insensitively.
NULL_PLACEHOLDERS = ("NULL", "N/A", "none", "nil")

# Transliterations for letters and punctuation that do not decompose to an ASCII base letter.
ASCII_TRANSLITERATIONS = {
    "ß": "ss",
    "æ": "ae",
    "Æ": "AE",
    "œ": "oe",
    "Œ": "OE",
    "ø": "o",
    "Ø": "O",
    "ł": "l",
    "Ł": "L",
    "‘": "'",
    "’": "'",
    "–": "-",
    "—": "-",
}

ACCENTED_LETTERS = range(0x00C0, 0x0180)
COMBINING_MARKS = r"\u0300-\u036F"

_BASE_LETTERS = {
    letter: base
    for letter in map(chr, ACCENTED_LETTERS)
    if (base := unicodedata.normalize("NFD", letter)[0]).isascii()
}
_TRANSLITERATIONS = _BASE_LETTERS | ASCII_TRANSLITERATIONS


def anchor_pattern(pattern: str) -> str:
    """Anchor a regex to match the entire string; `$` would allow a trailing line break."""
    return rf"\A(?s:{pattern})\z"


def sql_string(text: str) -> str:
    """Quote text as a Spark SQL string literal, escaping `$` to prevent `${...}` substitution."""
    return "'" + re.sub(r"[\\'$]", lambda match: f"\\{ord(match[0]):03o}", text) + "'"


def quote_identifier(text: str) -> str:
    """Quote arbitrary text as a Spark SQL identifier."""
    return "`" + text.replace("`", "``") + "`"


def is_missing(text: Column) -> Column:
    """Return true for null or empty strings. The result is never null."""
    return coalesce(text, lit("")) == ""


def trim_whitespace(text: Column) -> Column:
    """Strip leading and trailing spaces, tabs and line breaks."""
    return btrim(text, lit(WHITESPACE))


def is_null_placeholder(text: Column) -> Column:
    """Return true if the entire string is a null placeholder; substring matches do not count."""
    return text.rlike(anchor_pattern(f"(?i){'|'.join(NULL_PLACEHOLDERS)}"))


def scrubbed(text: Column) -> Column:
    """Trim whitespace and convert blank strings and null placeholders to null."""
    padding = r"[ \t\r\n]*+"
    is_null_like = text.rlike(
        anchor_pattern(f"{padding}(?i:{'|'.join(NULL_PLACEHOLDERS)})?{padding}")
    )
    return when(~is_null_like, trim_whitespace(text))


def to_ascii(text: Column) -> Column:
    """Transliterate text to ASCII, stripping accents and replacing unmapped characters with `?`."""
    single_char_map = {
        char: replacement
        for char, replacement in _TRANSLITERATIONS.items()
        if len(replacement) == 1
    }
    transliterated = translate(
        text, "".join(single_char_map), "".join(single_char_map.values())
    )
    for char, replacement in _TRANSLITERATIONS.items():
        if char not in single_char_map:
            transliterated = replace(transliterated, lit(char), lit(replacement))
    transliterated = regexp_replace(transliterated, f"[{COMBINING_MARKS}]", "")
    transliterated = regexp_replace(transliterated, r"[^\x00-\x7F]", "?")
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, text).otherwise(transliterated)


def count_untransliterable_chars(text: Column) -> Column:
    """Count the code points that `to_ascii` replaces with `?`."""
    unmapped_pattern = rf"[^\x00-\x7F{COMBINING_MARKS}{''.join(_TRANSLITERATIONS)}]"
    return regexp_count(text, lit(unmapped_pattern))
