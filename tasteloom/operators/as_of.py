"""Forward as-of join that matches each row to the next event."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    desc,
    desc_nulls_last,
    last,
    struct,
    when,
)

from tasteloom.functions.times import is_later_than
from tasteloom.operators.ordering import with_running_sum
from tasteloom.operators.skew import KeyProfile, lookup_join


def join_next_event(
    rows: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    event_order: Sequence[str],
    tolerance: timedelta,
) -> DataFrame:
    """Join each row to the first event with the same keys at or after its ``time_col``.

    ``event_order`` starts with the event time column; its other columns break ties. The added
    columns are null if no event occurs within ``tolerance`` (inclusive).

    Rows and events are unioned into one timeline rather than joined pairwise, so the cost is a
    sort regardless of how many of them share a key and a time window.
    """
    fields = [
        *event_order,
        *(c for c in events.columns if c not in {*keys, *event_order}),
    ]
    timeline = rows.withColumn("_at", col(time_col)).unionByName(
        events.select(
            *keys, col(event_order[0]).alias("_at"), struct(*fields).alias("_event")
        ),
        allowMissingColumns=True,
    )
    has_hot_key = KeyProfile(timeline, *keys).hot is not None
    with_next = (
        _find_next_event_by_position if has_hot_key else _find_next_event_by_window
    )(timeline, list(keys))
    within_tolerance = ~is_later_than(f"_next.{event_order[0]}", time_col, tolerance)
    event_cols = [
        when(within_tolerance, col(f"_next.{field}")).alias(field) for field in fields
    ]
    return with_next.select(*rows.columns, *event_cols)


def _find_next_event_by_window(timeline: DataFrame, keys: list[str]) -> DataFrame:
    """Backfill the next event with a descending window. Each key is processed in a single task."""
    desc_window = (
        Window.partitionBy(*keys)
        .orderBy(desc("_at"), desc_nulls_last("_event"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    with_next = timeline.withColumn(
        "_next", last("_event", ignorenulls=True).over(desc_window)
    )
    return with_next.filter(col("_event").isNull())


def _find_next_event_by_position(timeline: DataFrame, keys: list[str]) -> DataFrame:
    """Number all events in order, then join each row with n preceding events to event n + 1."""
    is_event = col("_event").isNotNull()
    numbered = with_running_sum(
        timeline.withColumn("_count", is_event.cast("int")),
        [*keys, "_at", asc_nulls_first("_event")],
        "_count",
        "_before",
    )
    next_events = numbered.filter(is_event).select(
        *keys, (col("_before") - 1).alias("_before"), col("_event").alias("_next")
    )
    return lookup_join(
        numbered.filter(~is_event), next_events, [*keys, "_before"], "left"
    )
