"""The incremental job, its steps, and consistency checks between the feed and the offline table."""

from contextlib import suppress
from datetime import timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from peakcast.functions.times import time_literal
from peakcast.operators import compare, increments
from peakcast.operators.feed import minute_readings
from peakcast.plans.incremental import Increment, refresh_snapshot, update_stores
from peakcast.queries.sandbox import Sandbox
from peakcast.scratch import checkpoint_to_storage
from peakcast.session import run_concurrently
from peakcast.sources.raw import DeliverySimulator, export
from peakcast.sources.tables import read_table
from peakcast.spec import FLUX

# How long before the last pull each run of the restart simulation takes place.
_RUN_TIMES = {1: timedelta(hours=12), 2: timedelta(hours=6), 3: timedelta(0)}
_INTERRUPTED_RUN = 2


def incremental_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the incremental job on a JSON export of the feed and return the rows appended to the offline table."""
    sandbox = Sandbox(spark, data_dir, "incremental")
    export_feed = partial(
        export, sandbox.table("flux_feed"), sandbox.path("feed"), "json"
    )
    store, _ = run_concurrently(spark, sandbox.copy_offline, export_feed)
    return update_stores(
        spark, sandbox.path("feed"), store.root, sandbox.path("online")
    )


def incremental_raw_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the incremental job with raw observations as history, so the appended rows match a full recomputation."""
    sandbox = Sandbox(spark, data_dir, "raw-history")
    return _run_update(spark, sandbox, archive=sandbox.source("flux_archive"))


def append_batch_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the incremental job and return a manifest of the appended batches, per sensor and month."""
    return increments.build_batch_manifest(
        _run_update(spark, Sandbox(spark, data_dir, "manifest"))
    )


def incremental_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the incremental job three times as the feed grows, and return the appended rows tagged with ``run_no``.

    To simulate a failure, the second run is interrupted while publishing its files and then restarted. The restart
    must not lose or duplicate any rows.
    """
    sandbox = Sandbox(spark, data_dir, "restart")
    records = sandbox.table("flux_feed")
    store = sandbox.copy_offline()
    last_pull = time_literal(records.agg(F.max("fetched_at")).collect()[0][0])
    delivery_run = coalesce(
        *(
            when(col("fetched_at") <= last_pull - lit(offset), n)
            for n, offset in _RUN_TIMES.items()
        )
    )
    simulator = DeliverySimulator(records, delivery_run, sandbox.path("feed"))
    run_job = partial(
        update_stores,
        spark,
        sandbox.path("feed"),
        store.root,
        sandbox.path("online"),
        feed_format="parquet",
    )
    batches = []
    for run_no in _RUN_TIMES:
        simulator.deliver(run_no)
        if run_no == _INTERRUPTED_RUN:
            with suppress(InterruptedError):
                run_job(run_id=f"run_{run_no}", progress=_stop_before_last_file)
        batches.append(
            run_job(run_id=f"run_{run_no}").withColumn("run_no", lit(run_no))
        )
    return reduce(DataFrame.unionByName, batches)


def refresh_online_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each updated sensor's latest feature row into the online snapshot, and return the snapshot."""
    sandbox = Sandbox(spark, data_dir, "refresh")
    return refresh_snapshot(
        sandbox.table("flux_feed"),
        sandbox.table("stored_features"),
        sandbox.copy_online(),
    )


def new_feed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed readings after each sensor's high-water mark (``mark``), its latest stored timestamp."""
    new_readings = increments.filter_new_readings(
        *_read_feed_and_store(spark, data_dir)
    )
    return new_readings.select(
        "feed_record_id", "sensor_id", "time", "xrsb_flux", "mark"
    )


def history_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an incremental run's lookback history: the 24 hours of stored flux before each sensor's new readings."""
    readings, stored = _read_feed_and_store(spark, data_dir)
    return increments.history_context(
        stored,
        increments.get_first_new_times(
            increments.filter_new_readings(readings, stored)
        ),
    )


def merge_seam_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicates and gaps per sensor at the boundary of stored and new readings, before features are derived."""
    readings, stored = _read_feed_and_store(spark, data_dir)
    new_readings = increments.filter_new_readings(
        readings.select("sensor_id", "time"), stored
    )
    return increments.audit_increment_boundary(
        checkpoint_to_storage(new_readings), stored
    )


def store_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how far the store lags the feed per sensor, and whether a pause has caused permanent data loss."""
    return increments.compute_freshness(*_read_feed_and_store(spark, data_dir))


def store_feed_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff stored flux against the feed over their overlapping period, to find revisions that the store ignored."""
    readings, stored = _read_feed_and_store(spark, data_dir)
    feed = checkpoint_to_storage(
        increments.deduplicate_readings(readings.dropna(subset="xrsb_flux"))
    )
    sides = {"store": stored.select(*feed.columns), "feed": feed}
    return compare.multiset_diff(compare.trim_to_shared_period(sides, ["sensor_id"]))


def incremental_vs_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minutes where the incremental job, using stored rows as history, differs from a full recomputation."""
    tables = ("flux_feed", "stored_features", "flux_archive")
    records, stored, archive = (read_table(spark, data_dir, name) for name in tables)
    sides = {
        "incremental": Increment.on_stored_history(records, stored).complete_rows(),
        "full": Increment.on_raw_history(records, stored, archive).complete_rows(),
    }
    return compare.keyed_diff(sides, ["sensor_id", "time"], FLUX.measures)


def _read_feed_and_store(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return minute_readings(read_table(spark, data_dir, "flux_feed")), read_table(
        spark, data_dir, "stored_features"
    )


def _run_update(
    spark: SparkSession, sandbox: Sandbox, archive: str | None = None
) -> DataFrame:
    paths = (
        sandbox.source("flux_feed"),
        sandbox.copy_offline().root,
        sandbox.path("online"),
    )
    return update_stores(spark, *paths, feed_format="parquet", archive=archive)


def _stop_before_last_file(files_left: int) -> None:
    if files_left == 1:
        raise InterruptedError("stopped for the restart drill")
