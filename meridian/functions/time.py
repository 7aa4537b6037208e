"""Time-of-day buckets for trip analyses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day parts in time order with their first hour: 6-11 morning, 12-17 afternoon, 18-23 evening, 0-5 night.
DAY_PARTS = ("morning", "afternoon", "evening", "night")


def day_part(hour, labels: tuple[str, str, str, str] = DAY_PARTS) -> Column:
    """The day part of an hour 0-23, named by ``labels`` in time order; a null hour gives null."""
    h = F.col(hour) if isinstance(hour, str) else hour
    morning, afternoon, evening, night = labels
    return (F.when(h.between(6, 11), F.lit(morning))
            .when(h.between(12, 17), F.lit(afternoon))
            .when(h.between(18, 23), F.lit(evening))
            .when(h.between(0, 5), F.lit(night)))


def day_part_index(part) -> Column:
    """Position of a day part in time order (0 morning ... 3 night)."""
    p = F.col(part) if isinstance(part, str) else part
    expr = None
    for i, name in enumerate(DAY_PARTS):
        expr = F.when(p == name, F.lit(i)) if expr is None else expr.when(p == name, F.lit(i))
    return expr


def date_parts(ts) -> dict[str, Column]:
    """Day of month, hour and weekday (1 = Sunday ... 7 = Saturday) of a timestamp column."""
    t = F.col(ts) if isinstance(ts, str) else ts
    return {"day": F.dayofmonth(t), "hour": F.hour(t), "weekday": F.dayofweek(t)}
