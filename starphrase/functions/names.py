"""Expressions for app names, which are stored percent-encoded because they come from file names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starphrase.functions import ColumnOrName
from starphrase.functions.text import tokenize

ESCAPE = "%[0-9A-Fa-f]{2}"
STRAY_PERCENT = "%(?![0-9A-Fa-f]{2})"
# Matches the lead byte of a UTF-8 encoded surrogate. It is invalid, as are its two continuation bytes.
UNESCAPED_PERCENT = "(?i)%ED(?=%[AB][0-9A-F])"


def decode_app_name(name: ColumnOrName) -> Column:
    """Decode ``%XX`` escapes once, as UTF-8. Invalid bytes become U+FFFD; ``+`` and an unescaped ``%`` are preserved.

    Spark's ``url_decode`` expects form encoding: it treats ``+`` as a space and rejects an unescaped ``%``,
    so both are escaped before decoding.
    """
    escaped = F.replace(
        F.regexp_replace(name, STRAY_PERCENT, "%25"), F.lit("+"), F.lit("%2B")
    )
    return F.url_decode(F.regexp_replace(escaped, UNESCAPED_PERCENT, "%FF"))


def split_name_words(name: ColumnOrName) -> Column:
    """Split a percent-encoded app name into words, treating each escape as a separator."""
    return tokenize(F.regexp_replace(name, ESCAPE, " "))
