"""An append-only Parquet table partitioned by batch, for data such as quarantined records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from peakcast.files import FileSystemClient, validate_name, parent_path
from peakcast.session import create_literal_df
from peakcast.sources.publication import Publisher

_COMPLETION_MARKER = "_COMPLETE"


class BatchLog:
    """Reads and appends to the log at ``root``. Rewriting a batch replaces its partition, so retries are idempotent."""

    def __init__(self, spark: SparkSession, root: str, schema: str) -> None:
        self.root = root.rstrip("/")
        self._spark = spark
        self._schema = schema

    def write(self, df: DataFrame, batch_id: int | str) -> DataFrame:
        """Write ``df`` to the partition for ``batch_id`` and read it back. A failed retry causes no data loss."""
        partition_dir = f"{self.root}/batch={validate_name(str(batch_id))}"
        Publisher(self._spark, partition_dir).replace(
            df.to(StructType.fromDDL(self._schema)).write, "batch"
        )
        FileSystemClient(self._spark, partition_dir).touch(
            f"{partition_dir}/{_COMPLETION_MARKER}"
        )
        return self._spark.read.schema(self._schema).parquet(partition_dir)

    def batches(self) -> list[str]:
        """Return the IDs of all fully written batches."""
        markers = FileSystemClient(self._spark, self.root).glob(
            f"{self.root}/batch=*/{_COMPLETION_MARKER}"
        )
        return [parent_path(marker).rpartition("=")[2] for marker in markers]

    def read(self) -> DataFrame:
        """Read all logged rows, including the ``batch`` partition column."""
        schema = f"{self._schema}, batch string"
        if not FileSystemClient(self._spark, self.root).exists(self.root):
            return create_literal_df(self._spark, [], schema)
        return self._spark.read.schema(schema).parquet(self.root)
