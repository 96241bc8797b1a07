"""Streaming ingestion of raw feed downloads into a table with one reading per sensor and minute."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, when, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from peakcast.operators.calendar import DAYS
from peakcast.operators.feed import (
    validate_payloads,
    minute_readings,
    explode_payload_records,
    rejected_payloads,
)
from peakcast.schemas import PAYLOAD_SCHEMA, REJECTED_PAYLOAD_SCHEMA
from peakcast.scratch import materialized, persisted
from peakcast.sources.batch_log import BatchLog
from peakcast.sources.calendar_table import CalendarTable
from peakcast.streaming.inbox import StreamSource

_READING_SCHEMA = "sensor_id bigint, time timestamp_ntz, xrsb_flux double, reading_count bigint, last_batch bigint"


def ingested_readings(spark: SparkSession, output: str) -> CalendarTable:
    """Return the output table of ``stream_payloads``: the maximum flux and reading count per sensor and minute."""
    return CalendarTable(spark, f"{output}/readings", _READING_SCHEMA, DAYS)


def stream_payloads(
    spark: SparkSession, inbox: StreamSource, output: str
) -> StreamingQuery:
    """Upsert readings from valid downloads into ``readings`` under ``output``; log rejected ones in ``quarantine``.

    There is no lateness limit. The target table serves as the state, and a batch rewrites only the date partitions
    that it has readings for.
    """
    output_table = ingested_readings(spark, output).create()
    quarantine_log = BatchLog(spark, f"{output}/quarantine", REJECTED_PAYLOAD_SCHEMA)

    def process_batch(payloads_df: DataFrame, batch_id: int) -> None:
        with persisted(validate_payloads(payloads_df)) as validated_df, materialized(
            _aggregate_by_minute(validated_df)
        ) as updates_df:
            quarantine_log.write(rejected_payloads(validated_df), batch_id)
            output_table.merge(
                updates_df,
                lambda existing_df: _merge_idempotently(
                    existing_df, updates_df, batch_id
                ),
            )

    return inbox.follow(spark, PAYLOAD_SCHEMA, process_batch)


def _aggregate_by_minute(validated_df: DataFrame) -> DataFrame:
    by_minute = minute_readings(explode_payload_records(validated_df)).groupBy(
        "sensor_id", "time"
    )
    return by_minute.agg(
        F.max("xrsb_flux").alias("xrsb_flux"), count("*").alias("added")
    )


def _merge_idempotently(
    existing_df: DataFrame, updates_df: DataFrame, batch_id: int
) -> DataFrame:
    """Merge updates into existing rows, tracking each row's last batch ID so a replayed batch isn't double-counted."""
    is_new_update = F.sum("added").isNotNull() & ~F.max("last_batch").eqNullSafe(
        batch_id
    )
    reading_count = zeroifnull(F.sum("reading_count")) + when(
        is_new_update, F.sum("added")
    ).otherwise(0)
    return (
        existing_df.unionByName(updates_df, allowMissingColumns=True)
        .groupBy("sensor_id", "time")
        .agg(
            F.max("xrsb_flux").alias("xrsb_flux"),
            reading_count.alias("reading_count"),
            when(is_new_update, batch_id)
            .otherwise(F.max("last_batch"))
            .alias("last_batch"),
        )
    )
