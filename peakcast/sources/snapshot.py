"""A Parquet table that is fully overwritten on each write, such as the online snapshot.

Its directory exposes exactly the current rows to any Parquet reader. Writes are staged, so they may derive from the
current rows, and a failed write leaves the table unchanged. A single Parquet file can also be read as a snapshot.
"""

from pyspark.sql import DataFrame, SparkSession

from peakcast.files import FileSystemClient
from peakcast.schemas import FEATURE_SCHEMA
from peakcast.session import create_literal_df
from peakcast.sources.publication import Publisher
from peakcast.sources.single_series import scan_parquet


class Snapshot:
    """Reads and overwrites the table at ``root``."""

    def __init__(
        self, spark: SparkSession, root: str, schema: str = FEATURE_SCHEMA
    ) -> None:
        self.root = root.rstrip("/")
        self._spark, self._schema = spark, schema
        self._files, self._publisher = FileSystemClient(spark, root), Publisher(
            spark, self.root
        )

    def read(self) -> DataFrame:
        """Read the current rows. The result is valid until the next write, and empty before the first write."""
        paths = (
            [self.root]
            if self._files.is_file(self.root)
            else self._publisher.current_paths()
        )
        return (
            scan_parquet(self._spark, self._schema, *paths)
            if paths
            else create_literal_df(self._spark, [], self._schema)
        )

    def write(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``."""
        self._publisher.replace(df.write, "snapshot")
