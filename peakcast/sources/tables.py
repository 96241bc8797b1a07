"""Readers for a directory of Parquet tables with explicit schemas."""

from pyspark.sql import DataFrame, SparkSession

from peakcast.schemas import FEATURE_SCHEMA, TABLE_SCHEMAS
from peakcast.sources.single_series import scan_parquet


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table under ``data_dir``. It may be a single file or a directory."""
    return f"{str(data_dir).rstrip('/')}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table using its schema from ``peakcast.schemas.TABLE_SCHEMAS``."""
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def read_features(spark: SparkSession, path: str) -> DataFrame:
    """Read a feature table. If it is partitioned by year and month, the result includes those columns."""
    return scan_parquet(spark, FEATURE_SCHEMA, path)
