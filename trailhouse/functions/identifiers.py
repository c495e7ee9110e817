"""Normalization and canonicalization of visitor ids."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

MISSING_ID = "na"

# Fast path: nearly all ids are already canonical and can skip the expensive parsing.
_PLAIN_ID = r"\A(?:[1-9]\d*+|[a-z][a-z\d]*+)\z"
_OUTER_PADDING = " \t\N{NO-BREAK SPACE}"
_NUMBER = r"\A(\d+)(?:\.(\d+))?(?:e(\d{1,2}))?\z"
_MAX_NUMBER_LENGTH = 24
_MAX_DIGITS = 18


def normalize_id(value: Column, missing: str = MISSING_ID) -> Column:
    """Cast the id to a trimmed string, replacing null with ``missing``."""
    return F.coalesce(F.trim(value.cast("string")), F.lit(missing))


def is_identified_visitor(visitor_id: Column) -> Column:
    """Return false for ``MISSING_ID`` and the empty id, which are shared by many visitors."""
    return ~visitor_id.isin(MISSING_ID, "")


def canonical_id(visitor_id: Column) -> Column:
    """Canonicalize ids that differ only in padding, case or number format.

    ``0042``, ``42.0`` and ``4.2E1`` all map to ``42``. The decimal point is shifted with string
    operations, because casting to double would lose precision and make long ids collide.
    """
    trimmed = F.btrim(visitor_id, F.lit(_OUTER_PADDING))
    text = F.translate(trimmed, string.ascii_uppercase, string.ascii_lowercase)
    int_part, fraction, exponent = (
        F.regexp_extract(text, _NUMBER, group) for group in (1, 2, 3)
    )
    digits = F.concat(int_part, fraction)
    decimal_pos = F.length(int_part) + F.coalesce(exponent.try_cast("int"), F.lit(0))
    numeric_id = F.regexp_replace(F.rpad(digits, decimal_pos, "0"), r"\A0+(?=\d)", "")
    is_integer = (
        (int_part != "")
        & (F.length(text) <= _MAX_NUMBER_LENGTH)
        & F.substr(digits, decimal_pos + 1).rlike(r"\A0*\z")
        & (F.length(numeric_id) <= _MAX_DIGITS)
    )
    is_canonical = visitor_id.rlike(_PLAIN_ID)
    return F.when(is_canonical, visitor_id).when(is_integer, numeric_id).otherwise(text)
