"""Expressions for parsing and validating star ratings from exported scores."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from starphrase.functions import ColumnOrName, as_column

NEGATIVE = 1
POSITIVE = 5
EXTREME_RATINGS = (NEGATIVE, POSITIVE)
STARS = (1, 2, 3, 4, 5)

# Matches a decimal number with optional surrounding whitespace and captures its integer part.
SCORE_PATTERN = r"\A\s*([+-]?[0-9]+)(?:\.[0-9]*)?\s*\z"


def parse_rating(score: ColumnOrName) -> Column:
    """Parse the integer part of a score such as ``5``, ``4.7`` or `` +3 ``, returning null for malformed input.

    Never raises, regardless of the session's ANSI mode. Ratings outside 1 to 5 are preserved. The five
    standard scores take a fast path that skips the regular expression.
    """
    text = as_column(score).cast("string")
    integer_part = F.regexp_extract(text, SCORE_PATTERN, 1)
    is_standard = text.isin([str(star) for star in STARS])
    return (
        F.when(is_standard, text)
        .otherwise(F.nullif(integer_part, F.lit("")))
        .try_cast("int")
    )


def is_valid_rating(rating: ColumnOrName) -> Column:
    """Return whether a rating is from 1 to 5. A null rating returns false rather than null."""
    return F.coalesce(rating, F.lit(0)).isin(*STARS)


def valid_rating_or_null(rating: ColumnOrName) -> Column:
    """Replace ratings outside 1 to 5 with null, so that averages ignore them."""
    return F.when(is_valid_rating(rating), as_column(rating))


def lookup_by_rating(mapping: Mapping[int, object]) -> Column:
    """Map each row's ``rating`` to its literal value in ``mapping``."""
    return F.coalesce(
        *[F.when(F.col("rating") == rating, value) for rating, value in mapping.items()]
    )
