"""Readers and writers for raw input files: archive exports, feed records and forecast requests."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, when

from peakcast.files import OwnFolder, path_basename, parent_path
from peakcast.operators.feed import with_validation_flags
from peakcast.schemas import (
    ARCHIVE_SCHEMA,
    FEED_SCHEMA,
    DEFAULT_SENSOR_ID,
    REQUEST_SCHEMA,
)

# Spark's text formats default to millisecond precision, which would truncate timestamps.
_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
# Text formats are bulky, so compress them. Gzip isn't splittable, so limit the records per file.
_COMPRESSED_TEXT_OPTIONS = {"compression": "gzip", "maxRecordsPerFile": "1000000"}

# Fail on malformed records. Parsed as rows of nulls, they would be mistaken for an outage.
READ_OPTIONS = {
    "parquet": {},
    "orc": {},
    "csv": {"mode": "FAILFAST", "header": "true", "enforceSchema": "false"},
    "json": {"mode": "FAILFAST"},
}
FORMATS = tuple(READ_OPTIONS)

# Raw feed downloads: each file is one JSON array, which may span multiple lines.
DOWNLOADS = "downloads"
# Feed downloads as Parquet rows with ``schemas.PAYLOAD_SCHEMA``, each with its sensor and timestamp.
PAYLOAD_TABLE = "payloads"

_SENSOR_DEFAULTS = {"sensor_id": DEFAULT_SENSOR_ID}


def read_archive(
    spark: SparkSession, path: str, file_format: str = "parquet"
) -> DataFrame:
    """Read an archive export in any of the ``FORMATS``."""
    return _read(spark, path, ARCHIVE_SCHEMA, file_format).fillna(_SENSOR_DEFAULTS)


def read_feed(spark: SparkSession, path: str, file_format: str = "json") -> DataFrame:
    """Read feed records, stored one per row or line in any of the ``FORMATS``, or as ``DOWNLOADS``."""
    if file_format == DOWNLOADS:
        return _read(spark, path, FEED_SCHEMA, "json", multiLine="true").fillna(
            _SENSOR_DEFAULTS
        )
    return _read(spark, path, FEED_SCHEMA, file_format).fillna(_SENSOR_DEFAULTS)


def read_requests(
    spark: SparkSession, path: str, file_format: str = "parquet"
) -> DataFrame:
    """Read forecast requests in any of the ``FORMATS``."""
    return _read(spark, path, REQUEST_SCHEMA, file_format)


def export(rows: DataFrame, path: str, file_format: str) -> None:
    """Write rows to a new directory so that they round-trip losslessly through this module's readers."""
    compression_options = (
        _COMPRESSED_TEXT_OPTIONS if file_format in ("csv", "json") else {}
    )
    rows.write.options(header=True, **_TIMESTAMP_OPTIONS, **compression_options).format(
        file_format
    ).save(path)


def route_feed(feed_df: DataFrame, path: str) -> DataFrame:
    """Write records to a new directory under ``outcome=accepted`` or ``outcome=rejected``; return the rejected ones."""
    flagged_df = with_validation_flags(feed_df)
    routed_df = flagged_df.withColumn(
        "outcome", when(col("rejected"), "rejected").otherwise("accepted")
    ).drop("rejected")
    routed_df.write.partitionBy("outcome").parquet(path)
    written_df = feed_df.sparkSession.read.schema(routed_df.schema).parquet(path)
    return written_df.filter(col("outcome") == "rejected").drop("outcome")


class DeliverySimulator:
    """Replays a recorded table as numbered batches of Parquet files, moved into the ``inbox`` directory on demand."""

    def __init__(self, rows: DataFrame, delivery_col: Column, inbox: str) -> None:
        self._inbox = inbox
        self._waiting = OwnFolder(rows.sparkSession, parent_path(inbox), "waiting")
        self._waiting.make_folder(inbox)
        rows.withColumn("delivery", delivery_col).write.partitionBy("delivery").parquet(
            self._waiting.path
        )

    def deliver(self, delivery_id: int) -> None:
        for file in self._waiting.glob(
            f"{self._waiting.path}/delivery={delivery_id}/*.parquet"
        ):
            self._waiting.move(
                file, f"{self._inbox}/{delivery_id}-{path_basename(file)}"
            )


def _read(
    spark: SparkSession, path: str, schema: str, file_format: str, **options: str
) -> DataFrame:
    if file_format not in FORMATS:
        raise ValueError(
            f"unknown format {file_format!r}; expected one of {', '.join(FORMATS)}"
        )
    return (
        spark.read.schema(schema)
        .options(**READ_OPTIONS[file_format], **options)
        .format(file_format)
        .load(path)
    )
