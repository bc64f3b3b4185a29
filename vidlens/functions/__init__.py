"""Column functions: native Spark expressions applied to whole tables."""

from vidlens.functions.durations import duration_seconds, duration_seconds_or_zero
from vidlens.functions.numbers import counter_from_text, engagement_rate, safe_ratio, relative_change
from vidlens.functions.times import (
    MONTH_NAMES, WEEKDAY_NAMES, month_name, parse_instant, parse_wall_clock, period_start,
    publish_hour, publish_weekday, weekday_name, format_wall_clock,
)

__all__ = [
    "duration_seconds", "duration_seconds_or_zero", "counter_from_text", "engagement_rate",
    "safe_ratio", "relative_change", "MONTH_NAMES", "WEEKDAY_NAMES", "month_name",
    "parse_instant", "parse_wall_clock", "period_start", "publish_hour", "publish_weekday",
    "weekday_name", "format_wall_clock",
]
