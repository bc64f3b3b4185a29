"""Counters, ratios and relative changes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def counter_from_text(text: Column | str) -> Column:
    """A counter parsed from decimal text such as ``12`` or ``12.0``.

    Extracts written by tools that turn a once-null integer column into
    floats carry a ``.0`` suffix, which a plain bigint cast would reject.
    Null, empty or unparseable text gives 0; the fraction, if any, is dropped.
    """
    text = _col(text)
    # Plain integers take the cheap path; the decimal parse runs only for the rest.
    return F.coalesce(text.try_cast("bigint"),
                      F.floor(text.try_cast("decimal(38,9)")).try_cast("bigint"),
                      F.lit(0).cast("bigint"))


def safe_ratio(num: Column | str, den: Column | str) -> Column:
    """``num / den`` as a double, exactly 0 when ``den`` is 0, null when either is null."""
    num, den = _col(num), _col(den)
    return (F.when(num.isNull() | den.isNull(), F.lit(None).cast("double"))
             .when(den == 0, F.lit(0.0))
             .otherwise(num.cast("double") / den.cast("double")))


def engagement_rate(likes: Column | str, comments: Column | str, views: Column | str) -> Column:
    """(likes + comments) / views as a fraction, neither rounded nor capped; 0 with no views."""
    return safe_ratio(_col(likes) + _col(comments), views)


def relative_change(current: Column | str, previous: Column | str) -> Column:
    """(current - previous) / previous, null when previous is missing or 0."""
    current, previous = _col(current), _col(previous)
    return F.when(previous != 0, (current.cast("double") - previous.cast("double"))
                  / previous.cast("double"))
