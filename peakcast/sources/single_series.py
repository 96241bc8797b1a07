"""Readers for feature stores written by a single-sensor system.

Their files have no sensor column and use nanosecond timestamps, for which Spark has no data type.
"""

import re
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    raise_error,
    regexp_replace,
    when,
)

from peakcast.files import FileSystemClient
from peakcast.functions.times import time_from_epoch_micros, integer_divide
from peakcast.operators.joins import join_per_key
from peakcast.schemas import FEATURE_COLUMNS, FEATURE_SCHEMA, DEFAULT_SENSOR_ID
from peakcast.session import create_literal_df

_RAW_TIME_SCHEMA = FEATURE_SCHEMA.replace("time timestamp_ntz", "time bigint")
_SPARK_PART_FILE_PATTERN = r"part-[0-9]{5,}-[0-9a-f-]{36}[^/]*$"
_URI_SCHEME_PATTERN = r"^[^/]*:/+"


def scan_parquet(
    spark: SparkSession, schema: str, *paths: str, **options: str
) -> DataFrame:
    """Read Parquet with an explicit schema. Feature rows from a single-series store get ``DEFAULT_SENSOR_ID``.

    Updates may have added Spark-written files to such a store. These are identified by file name.
    """
    df = spark.read.schema(schema).options(**options).parquet(*paths)
    if schema != FEATURE_SCHEMA or not _has_nanoseconds(df):
        return df
    epoch_time = col("time")
    micros = when(
        col("_metadata.file_name").rlike(_SPARK_PART_FILE_PATTERN), epoch_time
    ).otherwise(_nanos_to_micros(epoch_time))
    raw_df = spark.read.schema(_RAW_TIME_SCHEMA).options(**options).parquet(*paths)
    return raw_df.withColumns(
        {
            "sensor_id": coalesce("sensor_id", lit(DEFAULT_SENSOR_ID)),
            "time": time_from_epoch_micros(micros),
        }
    )


def read_single_series(
    spark: SparkSession, sensor_id_by_path: Mapping[str, int]
) -> DataFrame:
    """Read multiple single-series stores in one scan, assigning each its sensor ID from ``sensor_id_by_path``."""
    if not sensor_id_by_path:
        return create_literal_df(spark, [], FEATURE_SCHEMA)
    lookup_rows = (
        {
            "store": re.sub(
                _URI_SCHEME_PATTERN, "", FileSystemClient(spark, path).address(path)
            ),
            "sensor_id": sensor_id,
        }
        for path, sensor_id in sensor_id_by_path.items()
    )
    reader = spark.read.schema(_RAW_TIME_SCHEMA).options(
        recursiveFileLookup=True, pathGlobFilter="*.parquet"
    )
    store_path = regexp_replace(
        "_metadata.file_path",
        f"{_URI_SCHEME_PATTERN}|(/year=[^/]*/month=[^/]*)?/[^/]*$",
        "",
    )
    raw_df = (
        reader.parquet(*sensor_id_by_path)
        .withColumn("store", store_path)
        .drop("sensor_id")
    )
    joined_df = join_per_key(
        raw_df,
        create_literal_df(spark, lookup_rows, "store string, sensor_id bigint"),
        ["store"],
        "left",
    )
    layout_error = raise_error(
        concat(
            lit("a store has files outside its year and month folders, in "), "store"
        )
    )
    columns = {
        "sensor_id": coalesce("sensor_id", layout_error),
        "time": time_from_epoch_micros(_nanos_to_micros(col("time"))),
    }
    return joined_df.withColumns(columns).select(*FEATURE_COLUMNS)


def _has_nanoseconds(df: DataFrame) -> bool:
    non_spark_file = next(
        (
            file
            for file in df.inputFiles()
            if not re.search(_SPARK_PART_FILE_PATTERN, file)
        ),
        None,
    )
    return (
        non_spark_file is not None
        and "time (TIMESTAMP(NANOS"
        in FileSystemClient.parquet_schema(df.sparkSession, non_spark_file)
    )


def _nanos_to_micros(nanos: Column) -> Column:
    return integer_divide(nanos, 1000) - (nanos % 1000 < 0).cast("int")
