"""Wall-clock and instant parsing, publishing-time features and periods.

Publication times are instants and every feature derived from them is taken
in UTC. Extraction times are naive wall-clock readings and are never shifted.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spanish day names, Monday first (index 0 = Monday).
WEEKDAY_NAMES = ["Lunes", "Martes", "Miércoles", "Jueves", "Viernes", "Sábado", "Domingo"]
# Spanish month names, January first.
MONTH_NAMES = ["Enero", "Febrero", "Marzo", "Abril", "Mayo", "Junio", "Julio", "Agosto",
               "Septiembre", "Octubre", "Noviembre", "Diciembre"]

WALL_CLOCK_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:[0-5]\d\z"
INSTANT_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}(:?\d{2})?)\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_wall_clock(text: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text as a zone-less timestamp; null when not a valid time."""
    text = _col(text)
    # The pattern fixes every field's position, so the parts are plain substrings.
    part = [F.substring(text, pos, size).try_cast("int")
            for pos, size in ((1, 4), (6, 2), (9, 2), (12, 2), (15, 2), (18, 2))]
    return F.when(text.rlike(WALL_CLOCK_PATTERN),
                  F.try_make_timestamp_ntz(part[0], part[1], part[2], part[3], part[4],
                                           part[5].cast("decimal(16,6)")))


def format_wall_clock(ts: Column | str) -> Column:
    """A zone-less timestamp back to ``yyyy-MM-dd HH:mm:ss`` text."""
    return F.date_format(_col(ts), "yyyy-MM-dd HH:mm:ss")


def parse_instant(text: Column | str) -> Column:
    """ISO 8601 date-time with ``Z`` or a numeric offset (``+05:30``, ``+0530`` or
    ``+05``) to an instant.

    Fractional seconds are optional. Anything else, including impossible
    days or hours, gives null.
    """
    text = _col(text)
    return F.when(text.rlike(INSTANT_PATTERN), text.try_cast("timestamp"))


def publish_hour(ts: Column | str) -> Column:
    """Hour 0-23 of an instant, in UTC (the session runs in UTC)."""
    return F.hour(_col(ts))


def publish_weekday(ts: Column | str) -> Column:
    """Weekday of an instant in UTC, Monday 0 to Sunday 6."""
    return F.weekday(_col(ts))


def weekday_name(weekday: Column | str, names: list[str] | None = None) -> Column:
    """Locale-independent day name for a Monday-0 weekday number."""
    names = names or WEEKDAY_NAMES
    return F.get(F.array(*[F.lit(n) for n in names]), _col(weekday))


def month_name(month: Column | str, names: list[str] | None = None) -> Column:
    """Month name for a month number 1-12."""
    names = names or MONTH_NAMES
    return F.get(F.array(*[F.lit(n) for n in names]), _col(month) - 1)


def period_start(ts: Column | str, grain: str) -> Column:
    """First day of the ``week`` (Monday), ``month`` or ``year`` holding ``ts``, as a date."""
    if grain not in ("week", "month", "year"):
        raise ValueError(f"unknown period grain: {grain}")
    day = F.to_date(_col(ts))
    if grain == "week":
        return F.date_sub(day, F.weekday(day))
    return F.trunc(day, grain)
