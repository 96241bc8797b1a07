"""Ingestion of raw feed payloads into typed records for the incremental job."""

from pyspark.sql import DataFrame, SparkSession

from peakcast.files import require_locations, resolve_run_name
from peakcast.operators.feed import (
    validate_payloads,
    explode_payload_records,
    rejected_payloads,
)
from peakcast.schemas import FEED_RECORD_SCHEMA, PAYLOAD_SCHEMA, REJECTED_PAYLOAD_SCHEMA
from peakcast.scratch import persisted
from peakcast.session import ensure_min_partitions
from peakcast.sources.batch_log import BatchLog

_RECORD_SCHEMA = (
    f"payload_id bigint, record_no int, sensor_id bigint, {FEED_RECORD_SCHEMA}"
)


def unpack_payloads(
    spark: SparkSession, payloads: str, output: str, run_id: str | None = None
) -> DataFrame:
    """Parse a Parquet table of feed payloads into typed records, and return the written records.

    Records are written to ``<output>/records``. A payload with any schema violation yields no records and is written
    to ``<output>/quarantine`` with the rejection reason.
    """
    require_locations(spark, inputs={"payload": payloads}, outputs={"output": output})
    run_id = resolve_run_name(run_id)
    with persisted(
        validate_payloads(
            ensure_min_partitions(spark.read.schema(PAYLOAD_SCHEMA).parquet(payloads))
        )
    ) as validated_df:
        BatchLog(spark, f"{output}/quarantine", REJECTED_PAYLOAD_SCHEMA).write(
            rejected_payloads(validated_df), run_id
        )
        return BatchLog(spark, f"{output}/records", _RECORD_SCHEMA).write(
            explode_payload_records(validated_df), run_id
        )
