"""Detect late-arriving feed readings and compute point-in-time features for each fetch.

A reading is *late* if it arrives after a reading from the same sensor that is at least a day newer. Arrival order is
``fetched_at``, then ``part``, then ``feed_record_id``. A *part* is a contiguous slice of a fetch that fits in one task.
"""

from dataclasses import replace
from datetime import timedelta
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    lit,
    sequence,
    shiftright,
    when,
)

from peakcast.functions.times import time_to_slot
from peakcast.operators.features import features_at_end
from peakcast.operators.feed import minute_readings, explode_payload_records
from peakcast.spec import FLUX, MINUTE

ALLOWED_LATENESS = timedelta(days=1)

# Output schema of ``check_lateness``.
CHECKED_READING_SCHEMA = (
    "sensor_id bigint, time timestamp_ntz, xrsb_flux double, fetched_at timestamp_ntz, newest timestamp_ntz, "
    "newest_before timestamp_ntz, updated_at timestamp_ntz, feed_record_id bigint, minutes_late bigint"
)

_PART_BITS = 16
_HOUR = timedelta(hours=1)
_PER_FETCH_SPEC = replace(FLUX, keys=("sensor_id", "fetched_at"))


def arrivals_from_records(records: DataFrame) -> DataFrame:
    """Extract readings from feed records. Records whose ids differ only in the low bits share a ``part``."""
    return minute_readings(records).withColumn(
        "part", shiftright("feed_record_id", _PART_BITS)
    )


def arrivals_from_downloads(validated_payloads: DataFrame) -> DataFrame:
    """Extract readings from valid payloads. Each payload is one ``part``, with record positions used as ids."""
    readings = minute_readings(explode_payload_records(validated_payloads))
    return readings.withColumns(
        {"part": col("payload_id"), "feed_record_id": col("record_no").cast("bigint")}
    )


def latest_minute_per_part(arrivals: DataFrame) -> DataFrame:
    """Return the latest event time (``top``) for each sensor, fetch and part."""
    return arrivals.groupBy(
        "sensor_id", col("fetched_at").alias("arrived_at"), "part"
    ).agg(F.max("time").alias("top"))


def check_lateness(
    arrivals: DataFrame,
    history: DataFrame | None = None,
    max_times: DataFrame | None = None,
) -> DataFrame:
    """Flag late readings in ``arrivals`` and union them with the previously retained on-time ``history``.

    ``feed_record_id`` and ``minutes_late`` are set only for late readings. On-time readings are deduplicated, keeping
    the earliest ``fetched_at``. Every row also has its sensor's latest event time (``newest``), the latest event time
    before this batch (``newest_before``), and the sensor's first fetch time in this batch (``updated_at``).

    Lateness is measured against a running maximum of event time in arrival order, computed at three levels: records
    within a part, parts within an hour, and hours within a sensor. History rows have no part or hour, so they sort
    first. Pass a saved result of ``latest_minute_per_part(arrivals)`` as ``max_times`` to avoid an extra scan.
    """
    reading_columns = ("sensor_id", "time", "xrsb_flux", "fetched_at")
    readings = arrivals.selectExpr(
        *reading_columns, "feed_record_id", "fetched_at AS arrived_at", "part"
    )
    if max_times is None:
        max_times = latest_minute_per_part(arrivals)
    if history is not None:
        readings = history.select(*reading_columns).unionByName(
            readings, allowMissingColumns=True
        )
        max_times = max_times.unionByName(
            history.select("sensor_id", col("time").alias("top")),
            allowMissingColumns=True,
        )
        max_times = max_times.groupBy("sensor_id", "arrived_at", "part").agg(
            F.max("top").alias("top")
        )
    segments = _with_sensor_progress(max_times, "part").selectExpr(
        "sensor_id",
        "struct(arrived_at, part) AS segment",
        "carried",
        "newest",
        "newest_before",
        "updated_at",
    )

    running_window = "PARTITION BY sensor_id, segment ORDER BY feed_record_id ROWS UNBOUNDED PRECEDING"
    is_late = f"arrived_at IS NOT NULL AND behind >= {ALLOWED_LATENESS // MINUTE}"
    return (
        readings.selectExpr("*", "struct(arrived_at, part) AS segment")
        .join(segments, ["sensor_id", "segment"], "left")
        .selectExpr(
            "*",
            f"bigint(greatest(max(time) OVER ({running_window}), carried) - time) DIV 60 AS behind",
        )
        .groupBy(
            "sensor_id",
            "time",
            "xrsb_flux",
            "newest",
            "newest_before",
            "updated_at",
            expr(f"if({is_late}, feed_record_id, NULL) AS feed_record_id"),
            expr(f"if({is_late}, behind, NULL) AS minutes_late"),
        )
        .agg(F.min("fetched_at").alias("fetched_at"))
    )


def features_at_each_fetch(on_time_readings: DataFrame) -> DataFrame:
    """For each new fetch that advances its sensor's latest minute, compute that minute's point-in-time features.

    These fetches have distinct latest minutes per sensor, so the join fan-out of a reading is bounded by the lookback.
    Readings join only to fetches they can affect: no feature reads the gap between the window and a longer lag.
    """
    by_fetch = on_time_readings.groupBy(
        "sensor_id",
        col("fetched_at").alias("arrived_at"),
        col("updated_at").alias("since"),
    )
    progress = _with_sensor_progress(by_fetch.agg(F.max("time").alias("top")))
    advancing = progress.filter(
        coalesce(col("top") > col("carried"), lit(True))
    ).filter("arrived_at >= since")
    fetches = advancing.select(
        "sensor_id", col("arrived_at").alias("fetched_at"), "top"
    )

    max_time = col("top")
    time_ranges = [
        (max_time - lit(max_lag * FLUX.step), max_time - lit(min_lag * FLUX.step))
        for min_lag, max_lag in FLUX.raw_reaches
    ]
    hour_buckets = reduce(
        array_union,
        (
            sequence(time_to_slot(start, _HOUR), time_to_slot(end, _HOUR))
            for start, end in time_ranges
        ),
    )
    in_range = reduce(
        or_, (col("time").between(start, end) for start, end in time_ranges)
    )
    readings = on_time_readings.select(
        "sensor_id", "time", "xrsb_flux", col("fetched_at").alias("known_since")
    )
    readings_as_of_fetch = (
        readings.withColumn("hour", time_to_slot(col("time"), _HOUR))
        .join(fetches.withColumn("hour", explode(hour_buckets)), ["sensor_id", "hour"])
        .filter((col("known_since") <= col("fetched_at")) & in_range)
    )
    return features_at_end(readings_as_of_fetch, _PER_FETCH_SPEC)


def _with_sensor_progress(max_times: DataFrame, *tie_breakers: str) -> DataFrame:
    """Add the running maximum of ``top`` over earlier arrivals (``carried``) and the sensor-level aggregates."""
    bucketed = max_times.withColumn(
        "hour", coalesce(time_to_slot(col("arrived_at"), _HOUR), lit(-1))
    )
    sensor_window = Window.partitionBy("sensor_id").orderBy("hour")
    hour_window = Window.partitionBy("sensor_id", "hour").orderBy(
        "arrived_at", *tie_breakers
    )
    unbounded_window = sensor_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    hourly_stats = bucketed.groupBy("sensor_id", "hour").agg(
        F.max("top").alias("top"), F.min("arrived_at").alias("arrived_at")
    )
    hourly_progress = hourly_stats.select(
        "sensor_id",
        "hour",
        F.max("top")
        .over(sensor_window.rowsBetween(Window.unboundedPreceding, -1))
        .alias("carried"),
        F.max("top").over(unbounded_window).alias("newest"),
        F.max(when(col("arrived_at").isNull(), col("top")))
        .over(unbounded_window)
        .alias("newest_before"),
        F.min("arrived_at").over(unbounded_window).alias("updated_at"),
    )
    previous_max = greatest(
        "carried",
        F.max("top").over(hour_window.rowsBetween(Window.unboundedPreceding, -1)),
    )
    return bucketed.join(hourly_progress, ["sensor_id", "hour"], "left").withColumn(
        "carried", previous_max
    )
