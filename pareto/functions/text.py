"""Text forms of points: the service's wire records.

Points travel as integers separated by single spaces (``"9 1"``) and results
are published as bracketed lists (``"[9, 1]"``).  Parsing and rendering are
native Spark string functions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Reasons a record is rejected, in the order they are checked.
REJECT_REASONS = ("null", "arity", "token", "range")


def render_point(xs: Sequence[Column]) -> Column:
    """``[x0, x1, ...]`` with plain decimal numbers."""
    return F.concat(F.lit("["), F.concat_ws(", ", *[x.cast("bigint").cast("string") for x in xs]), F.lit("]"))


def point_tokens(value: Column) -> Column:
    """Tokens of a record: trailing spaces dropped, then split on every single
    space, so doubled or leading spaces leave empty tokens."""
    return F.split(F.rtrim(value), " ", -1)


def record_pattern(dims: int) -> str:
    r"""A whole valid record of ``dims`` coordinates: signed decimal tokens
    separated by single spaces, then any trailing spaces.  ``\A`` and ``\z``
    anchor at the very ends of the text; ``$`` would also accept a trailing
    carriage return."""
    token = r"[+-]?[0-9]+"
    return rf"\A{token}(?: {token}){{{dims - 1}}} *\z"


def well_shaped(value: Column, dims: int) -> Column:
    """Whether ``value`` has the shape of a valid record of ``dims``
    coordinates; one anchored regular expression, no array is built."""
    return value.rlike(record_pattern(dims))
