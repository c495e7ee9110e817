"""Casts that return null for invalid input, whether or not the session is in ANSI mode."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted boolean literals, matched case-insensitively.
TRUE_WORDS = ("t", "true", "y", "yes", "1")
FALSE_WORDS = ("f", "false", "n", "no", "0")

_DECIMAL_NUMBER = r"\A\s*([+-]?\d+)(?:\.\d*)?\s*\z"


def lenient_int(value: Column) -> Column:
    """Cast a decimal to int, truncating toward zero; null on invalid input or 32-bit overflow."""
    integer_part = F.regexp_extract(value.cast("string"), _DECIMAL_NUMBER, 1)
    # A failed cast throws internally, which is expensive, so null out non-numeric values first.
    return F.nullif(integer_part, F.lit("")).try_cast("int")


def lenient_boolean(value: Column) -> Column:
    """Parse common boolean literals, returning null for any other value."""
    text = value.cast("string")
    return F.when(_matches_any_word(text, TRUE_WORDS), True).when(
        _matches_any_word(text, FALSE_WORDS), False
    )


def _matches_any_word(text: Column, words: tuple[str, ...]) -> Column:
    return text.rlike(rf"(?i)\A\s*(?:{'|'.join(words)})\s*\z")
