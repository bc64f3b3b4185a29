"""ISO 8601 durations as whole seconds.

Accepted form (upper case, no spaces): ``P``, optional ``nW`` and ``nD``, then
optionally ``T`` with optional ``nH``, ``nM`` and ``n`` or ``n.f`` ``S``. At
least one number follows ``P`` and at least one follows ``T``. Years, months,
signs and anything else are invalid and give null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Validity of the whole text; the amounts are then read unit by unit.
DURATION_PATTERN = (r"^P(?=\d|T\d)(?:\d+W)?(?:\d+D)?"
                    r"(?:T(?=\d)(?:\d+H)?(?:\d+M)?(?:\d+(?:\.\d+)?S)?)?\z")
UNIT_AMOUNT = r"\d+(?:\.\d+)?[WDHMS]"
# Seconds per unit letter; in a valid text M can only mean minutes.
UNIT_SECONDS = {"W": 604800, "D": 86400, "H": 3600, "M": 60, "S": 1}


def _seconds_of(amount: Column) -> Column:
    """Whole seconds of one ``<number><unit>`` piece such as ``5M`` or ``30.5S``."""
    unit = F.substring(amount, -1, 1)
    number = F.translate(amount, "WDHMS", "")
    whole = F.substring_index(number, ".", 1).try_cast("bigint")  # the fraction is cut off, never rounded
    weight = F.lit(0).cast("bigint")
    for letter, secs in UNIT_SECONDS.items():
        weight = F.when(unit == letter, F.lit(secs).cast("bigint")).otherwise(weight)
    return F.try_multiply(whole, weight)


def duration_seconds(text: Column | str) -> Column:
    """Whole seconds of an ISO 8601 duration, or null when it is not valid.

    The fraction of the seconds is dropped (``PT300.9S`` is 300). The sum is
    64-bit integer arithmetic; a value too large for it is null, not an error.
    Two regular-expression passes per value: one to validate, one to split
    the text into its unit amounts.
    """
    text = F.col(text) if isinstance(text, str) else text
    pieces = F.regexp_extract_all(text, F.lit(UNIT_AMOUNT), 0)
    total = F.aggregate(pieces, F.lit(0).cast("bigint"), lambda acc, x: F.try_add(acc, _seconds_of(x)))
    return F.when(text.rlike(DURATION_PATTERN), total)


def duration_seconds_or_zero(text: Column | str) -> Column:
    """As :func:`duration_seconds`, with null or invalid durations counting as 0."""
    return F.coalesce(duration_seconds(text), F.lit(0).cast("bigint"))
