"""Incremental processing of feed readings against the offline table.

A sensor's *watermark* (``mark``) is its latest stored timestamp. Readings after the watermark are *new*. If a sensor
has no watermark, all of its readings are new.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    bitwise_not,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    lit,
    row_number,
    when,
)

from peakcast.functions.times import (
    batch_label,
    floor_time,
    minutes_between,
    time_to_slot,
    integer_divide,
)
from peakcast.functions.values import finite_or_null
from peakcast.operators.joins import join_per_key
from peakcast.spec import FLUX

LOOKBACK = FLUX.lookback * FLUX.step
RAW_LOOKBACK = FLUX.raw_lookback * FLUX.step

_READING_COLUMNS = ("sensor_id", "time", "xrsb_flux")


def marks(stored: DataFrame) -> DataFrame:
    """Return the watermark (``mark``) for each stored sensor."""
    return stored.groupBy("sensor_id").agg(F.max("time").alias("mark"))


def deduplicate_readings(readings: DataFrame) -> DataFrame:
    """Keep the maximum reading per sensor and time. Overlapping fetches duplicate most minutes many times."""
    return readings.groupBy("sensor_id", "time").agg(
        F.max("xrsb_flux").alias("xrsb_flux")
    )


def filter_new_readings(readings: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the new minute readings, with their sensor's watermark as ``mark``."""
    return filter_after_watermark(
        join_per_key(readings, marks(stored), FLUX.keys, "left")
    )


def filter_after_watermark(df: DataFrame) -> DataFrame:
    """Keep rows where ``time`` is after ``mark`` or ``mark`` is null."""
    return df.filter(col("mark").isNull() | (col("time") > col("mark")))


def get_first_new_times(new_readings: DataFrame) -> DataFrame:
    """Return the ``first_new_time`` for each updated sensor."""
    return new_readings.groupBy("sensor_id").agg(F.min("time").alias("first_new_time"))


def history_context(stored: DataFrame, first_new_times: DataFrame) -> DataFrame:
    """Return stored flux within the lookback of each sensor's ``first_new_time``, including duplicates."""
    history = join_per_key(stored.select(*_READING_COLUMNS), first_new_times, FLUX.keys)
    return history.filter(col("time") >= col("first_new_time") - lit(LOOKBACK))


def union_stored_history(new_readings: DataFrame, stored: DataFrame) -> DataFrame:
    """Union new readings with the stored flux history needed to compute their features."""
    history = history_context(stored, get_first_new_times(new_readings)).withColumn(
        "xrsb_flux", finite_or_null(col("xrsb_flux"))
    )
    return new_readings.select(*_READING_COLUMNS).unionByName(
        history.select(*_READING_COLUMNS)
    )


def union_raw_history(
    readings: DataFrame, watermarks: DataFrame, observations: DataFrame
) -> DataFrame:
    """Union feed readings with their sensors' raw observations up to the watermark.

    Stored flux has gaps where rows were incomplete, and contains values that were already forward-filled. Raw
    observations have neither problem, so features derived from this union match a full recomputation. Rows too far
    before the watermark to affect any minute after it are dropped.
    """
    active_watermarks = watermarks.join(
        readings.select("sensor_id").distinct(), "sensor_id", "left_semi"
    )
    history = join_per_key(observations, active_watermarks, FLUX.keys).filter(
        col("time") <= col("mark")
    )
    with_watermark = join_per_key(
        readings.select(*_READING_COLUMNS), watermarks, FLUX.keys, "left"
    )
    combined = with_watermark.union(history.select(*_READING_COLUMNS, "mark"))
    in_lookback = col("time") >= floor_time(col("mark")) - lit(RAW_LOOKBACK)
    return combined.filter(col("mark").isNull() | in_lookback).drop("mark")


def get_latest_rows(df: DataFrame) -> DataFrame:
    """Return all rows at each sensor's latest timestamp, including ties."""
    return df.join(
        marks(df).withColumnRenamed("mark", "time"), ["sensor_id", "time"], "left_semi"
    )


def upsert_sensors(snapshot: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert ``updates`` into the snapshot by sensor, regardless of the existing row's timestamp."""
    return _merge_by_precedence(snapshot, updates, ["refreshed"])


def upsert_latest(snapshot: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert ``updates`` into the snapshot by sensor, unless the existing row is strictly newer."""
    return _merge_by_precedence(snapshot, updates, ["time", "refreshed"])


def _merge_by_precedence(
    snapshot: DataFrame, updates: DataFrame, precedence: list[str]
) -> DataFrame:
    combined = snapshot.withColumn("refreshed", lit(False)).unionByName(
        updates.withColumn("refreshed", lit(True))
    )
    rank = row_number().over(
        Window.partitionBy("sensor_id").orderBy(*map(desc, precedence))
    )
    return (
        combined.withColumn("rank", rank).filter("rank = 1").drop("rank", "refreshed")
    )


def audit_increment_boundary(new_readings: DataFrame, stored: DataFrame) -> DataFrame:
    """Count duplicates and gaps in the union of stored history and new readings, per updated sensor.

    ``seam_minutes`` is the time from the watermark to the first new reading.

    Minutes are encoded as one bitmap per hour. A run of consecutive minutes starts at each bit that is set in
    ``present`` but not in ``preceded`` (the previous minute is present), so gaps are counted without a sort.
    """
    history = history_context(stored, get_first_new_times(new_readings))
    combined = new_readings.select(
        "sensor_id", "time", "mark", lit(True).alias("is_new")
    ).unionByName(
        history.select("sensor_id", "time", lit(False).alias("is_new")),
        allowMissingColumns=True,
    )
    minute = col("minute")
    is_new = col("is_new")
    is_unshifted = col("shift") == 0
    minute_bit = expr("shiftleft(1L, int((minute + shift) % 60))")
    hourly_stats = (
        combined.select("*", time_to_slot(col("time")).alias("minute"))
        .withColumn("shift", explode(lit([0, 1])))
        .groupBy("sensor_id", integer_divide(minute + col("shift"), 60))
        .agg(
            count_if(is_unshifted & ~is_new).alias("history_rows"),
            count_if(is_unshifted & is_new).alias("new_rows"),
            bit_or(when(is_unshifted, minute_bit).otherwise(0)).alias("present"),
            bit_or(when(is_unshifted, 0).otherwise(minute_bit)).alias("preceded"),
            F.min(minute).alias("first"),
            F.max(minute).alias("last"),
            F.min(when(is_new, minute)).alias("first_new"),
            F.max("mark").alias("mark"),
        )
    )
    distinct_minutes = F.sum(bit_count("present"))
    run_count = F.sum(bit_count(col("present").bitwiseAND(bitwise_not("preceded"))))
    return hourly_stats.groupBy("sensor_id").agg(
        F.sum("history_rows").alias("history_rows"),
        F.sum("new_rows").alias("new_rows"),
        (F.sum("history_rows") + F.sum("new_rows") - distinct_minutes).alias(
            "repeated_rows"
        ),
        (run_count - 1).alias("gap_count"),
        (F.max("last") - F.min("first") + 1 - distinct_minutes).alias(
            "missing_minutes"
        ),
        (F.min("first_new") - time_to_slot(F.max("mark"))).alias("seam_minutes"),
    )


def compute_freshness(readings: DataFrame, stored: DataFrame) -> DataFrame:
    """Report, per sensor, how far the store lags the feed and whether the feed still extends back to the watermark."""
    watermark = col("mark")
    feed_first = col("feed_first")
    feed_last = col("feed_last")
    status = (
        when(feed_last.isNull(), "no_feed")
        .when(watermark.isNull(), "no_store")
        .when(feed_last <= watermark, "up_to_date")
        .when(minutes_between(watermark, feed_first) > 1, "data_lost")
        .otherwise("behind")
    )
    backlog = when(feed_last <= watermark, 0).otherwise(
        minutes_between(watermark, feed_last)
    )
    feed_ranges = readings.groupBy("sensor_id").agg(
        F.min("time").alias("feed_first"), F.max("time").alias("feed_last")
    )
    sensors = (
        marks(stored)
        .withColumn("mark", floor_time(watermark))
        .join(feed_ranges, "sensor_id", "full")
    )
    return sensors.withColumns({"backlog_minutes": backlog, "status": status})


def build_batch_manifest(appended: DataFrame) -> DataFrame:
    """Summarize appended rows per sensor and month, with a batch label derived from each group's first timestamp."""
    return appended.groupBy("sensor_id", "year", "month").agg(
        count("*").alias("row_count"),
        F.min("time").alias("first_time"),
        F.max("time").alias("last_time"),
        batch_label(F.min("time")).alias("batch_label"),
    )
