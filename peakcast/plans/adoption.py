"""Migration of feature stores from single-sensor systems."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import when

from peakcast.files import require_locations, resolve_run_name
from peakcast.plans.incremental import update_stores
from peakcast.sources.calendar_table import CalendarTable, in_batch
from peakcast.sources.single_series import read_single_series


def migrate_stores(
    spark: SparkSession,
    stores: Mapping[str, int],
    feed: str,
    offline: str,
    online: str,
    feed_format: str = "json",
) -> DataFrame:
    """Merge single-series stores into one offline table, then update it incrementally from the feed.

    ``stores`` maps each source store's location to its sensor ID. The source stores are not modified. Returns the
    full table with an ``origin`` column: 'adopted' for migrated rows or 'appended' for new ones.
    """
    inputs = {
        f"sensor {sensor_id}'s store": location
        for location, sensor_id in stores.items()
    } | {"feed": feed}
    require_locations(spark, inputs, outputs={"offline": offline, "online": online})
    if offline.rstrip("/") in {location.rstrip("/") for location in stores}:
        raise ValueError("the offline location must not be one of the stores")
    table = CalendarTable(spark, offline)
    run_id = resolve_run_name()
    table.replace(read_single_series(spark, stores))
    update_stores(spark, feed, offline, online, feed_format=feed_format, run_id=run_id)
    return table.read().withColumn(
        "origin", when(in_batch(run_id), "appended").otherwise("adopted")
    )
