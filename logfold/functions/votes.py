"""Parsing of ``user,color`` votes.

A vote is comma-delimited text with no quoting. Trailing empty fields are
dropped before the fields are counted; the first field is the user, the second
the color, both lower-cased and not trimmed; further fields are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The colors a vote may name, after lower-casing.
ALLOWED_COLORS = ("green", "blue", "red")

# Reasons a vote does not reach the table of accepted votes, in the order they apply.
NULL_VALUE = "null_value"
NO_COMMA = "no_comma"
MISSING_FIELD = "missing_field"
COLOR_NOT_ALLOWED = "color_not_allowed"


def _without_trailing_commas(value: Column) -> Column:
    return F.regexp_replace(value, ",+\\z", "")


def vote_user(value: Column) -> Column:
    return F.lower(F.substring_index(_without_trailing_commas(value), ",", 1))


def vote_color(value: Column) -> Column:
    return F.lower(F.split_part(_without_trailing_commas(value), F.lit(","), F.lit(2)))


def vote_reason(value: Column) -> Column:
    """Why a vote is not accepted, or null for an accepted vote."""
    return (
        F.when(value.isNull(), F.lit(NULL_VALUE))
        .when(~value.contains(","), F.lit(NO_COMMA))
        .when(~_without_trailing_commas(value).contains(","), F.lit(MISSING_FIELD))
        .when(~vote_color(value).isin(*ALLOWED_COLORS), F.lit(COLOR_NOT_ALLOWED))
    )
