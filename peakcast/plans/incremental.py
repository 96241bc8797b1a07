"""Incremental updates of the offline and online feature stores from the live feed.

Each run derives its watermarks from the offline table. Only complete rows are stored, and a row's label takes a day to
become available, so each run recomputes the last day and picks up late-arriving readings within it.
"""

import logging
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import least, lit, percentile_approx

from peakcast.files import require_locations, resolve_run_name
from peakcast.functions.times import time_literal
from peakcast.operators import increments
from peakcast.operators.archive import mask_flagged
from peakcast.operators.calendar import time_slice
from peakcast.operators.features import build_complete_features, build_latest_features
from peakcast.operators.feed import minute_readings, rejected_records
from peakcast.operators.joins import join_per_key
from peakcast.schemas import REJECTED_RECORD_SCHEMA
from peakcast.scratch import checkpoint_to_storage
from peakcast.session import run_concurrently
from peakcast.sources.batch_log import BatchLog
from peakcast.sources.calendar_table import CalendarTable
from peakcast.sources.publication import ProgressCallback
from peakcast.sources.raw import read_archive, read_feed
from peakcast.sources.snapshot import Snapshot
from peakcast.spec import FLUX

log = logging.getLogger(__name__)

# Maximum time between a reading and any row it affects, in either direction.
_MAX_LOOKBACK = (max(FLUX.lookback, FLUX.horizon) + FLUX.fill_limit) * FLUX.step
# Typical time span of a feed pull. It affects how much of the store is scanned, never the result.
_FEED_SPAN = timedelta(days=7)


@dataclass(frozen=True)
class Increment:
    """Feed readings newer than the store's watermarks, plus the lookback history needed to compute their features."""

    readings: DataFrame
    marks: DataFrame | None = None

    @classmethod
    def on_stored_history(
        cls, records_df: DataFrame, stored_df: DataFrame
    ) -> "Increment":
        """Build an increment with history from the stored feature rows.

        The history spans exactly one lookback period, so its rows cannot be emitted again as complete rows.
        """
        readings_df, cutoff = _get_readings_and_cutoff(records_df, stored_df)
        recent_df = time_slice(stored_df, cutoff)
        return cls(
            checkpoint_to_storage(
                increments.union_stored_history(
                    increments.filter_new_readings(readings_df, recent_df), recent_df
                )
            )
        )

    @classmethod
    def on_raw_history(
        cls, records_df: DataFrame, stored_df: DataFrame, archive_df: DataFrame
    ) -> "Increment":
        """Build an increment with history from the archive and the feed, so the result matches a full recomputation."""
        readings_df, cutoff = _get_readings_and_cutoff(records_df, stored_df)
        watermarks_df = checkpoint_to_storage(
            increments.marks(time_slice(stored_df, cutoff))
        )
        observations_df = mask_flagged(
            time_slice(archive_df, cutoff - increments.RAW_LOOKBACK)
        )
        return cls(
            checkpoint_to_storage(
                increments.union_raw_history(
                    readings_df, watermarks_df, observations_df
                )
            ),
            watermarks_df,
        )

    def complete_rows(self) -> DataFrame:
        """Return the complete feature rows to append to the offline table."""
        return self._new(build_complete_features(self.readings))

    def newest_rows(self) -> DataFrame:
        """Return each updated sensor's latest feature row for the online snapshot, preserving nulls."""
        return self._new(build_latest_features(self.readings))

    def _new(self, df: DataFrame) -> DataFrame:
        if self.marks is None:
            return df
        return increments.filter_after_watermark(
            join_per_key(df, self.marks, FLUX.keys, "left")
        ).drop("mark")


def update_stores(
    spark: SparkSession,
    feed: str,
    offline: str,
    online: str,
    *,
    feed_format: str = "json",
    quarantine: str | None = None,
    archive: str | None = None,
    run_id: str | None = None,
    progress: ProgressCallback | None = None,
) -> DataFrame:
    """Update the offline table and the online snapshot from the feed, and return the appended rows.

    Args:
        quarantine: Location for records with an invalid energy or time tag. Defaults to ``<offline>_quarantine``.
        archive: Parquet export of the archive. If set, lookback history uses raw observations instead of stored flux.
        run_id: Batch identifier. Rerunning with the same ID only completes that run's unfinished work.
    """
    require_locations(
        spark, inputs={"feed": feed, "offline": offline}, outputs={"online": online}
    )
    run_id = resolve_run_name(run_id)
    store = CalendarTable(spark, offline)
    snapshot = Snapshot(spark, online)
    store.finish_pending()
    if store.has_batch(run_id):
        log.info("run %s has already appended its rows", run_id)
        return store.read_batch(run_id)

    records_df = read_feed(spark, feed, feed_format)
    quarantine_log = BatchLog(
        spark, quarantine or f"{store.root}_quarantine", REJECTED_RECORD_SCHEMA
    )

    def build_increment() -> Increment:
        if archive:
            return Increment.on_raw_history(
                records_df, store.read(), read_archive(spark, archive)
            )
        return Increment.on_stored_history(records_df, store.read())

    increment, _ = run_concurrently(
        spark,
        build_increment,
        lambda: quarantine_log.write(rejected_records(records_df), run_id),
    )
    staged_batch, _ = run_concurrently(
        spark,
        lambda: store.stage_batch(increment.complete_rows(), run_id),
        lambda: snapshot.write(
            increments.upsert_sensors(snapshot.read(), increment.newest_rows())
        ),
    )
    # Commit last because it advances the watermarks. Until then, a restart replays this run exactly.
    store.commit_batch(staged_batch, progress)
    log.info("run %s updated %s and %s", run_id, offline, online)
    return store.read_batch(run_id)


def refresh_snapshot(
    records_df: DataFrame, stored_df: DataFrame, snapshot: Snapshot
) -> DataFrame:
    """Run only the online upsert of ``update_stores`` and return the snapshot, flagging updated rows as ``refreshed``."""
    increment = Increment.on_stored_history(records_df, stored_df)
    snapshot.write(increments.upsert_sensors(snapshot.read(), increment.newest_rows()))
    updated_sensors_df = increment.readings.select(
        "sensor_id", lit(True).alias("refreshed")
    ).distinct()
    return (
        snapshot.read()
        .join(updated_sensors_df, "sensor_id", "left")
        .fillna(False, ["refreshed"])
    )


def _get_readings_and_cutoff(
    records_df: DataFrame, stored_df: DataFrame
) -> tuple[DataFrame, datetime]:
    """Return the feed's deduplicated per-minute readings and the cutoff before which stored rows can be ignored.

    A sensor whose watermark predates the cutoff is equivalent to one with no watermark, so a run scans only the most
    recent months of the store, however long its history is. An unusually old reading moves the cutoff back only if
    its sensor has no recent watermark.
    """
    readings_df = checkpoint_to_storage(
        increments.deduplicate_readings(minute_readings(records_df))
    )
    first_time, median_time = readings_df.agg(
        F.min("time"), percentile_approx("time", 0.5, 100)
    ).first()
    if first_time and median_time - first_time > _FEED_SPAN:
        recent_start = median_time - _FEED_SPAN
        new_readings_df = increments.filter_new_readings(
            readings_df, time_slice(stored_df, recent_start)
        )
        (first_time,) = new_readings_df.agg(
            least(F.min("time"), time_literal(recent_start))
        ).first()
    return (
        readings_df,
        max(first_time or datetime.max, datetime.min + 2 * _MAX_LOOKBACK)
        - _MAX_LOOKBACK,
    )
