"""Working copies of the tables that a job modifies."""

from pyspark.sql import DataFrame, SparkSession

from peakcast.scratch import create_workspace
from peakcast.sources.calendar_table import CalendarTable
from peakcast.sources.registry import ModelRegistry
from peakcast.sources.snapshot import Snapshot
from peakcast.sources.tables import read_table, table_path


class Sandbox:
    """An isolated workspace for running a job on the tables in ``data_dir`` without modifying them."""

    def __init__(self, spark: SparkSession, data_dir: str, purpose: str) -> None:
        self.root = create_workspace(spark, purpose).path
        self._spark, self._data_dir = spark, data_dir

    def source(self, table_name: str) -> str:
        """Return the path of a source table."""
        return table_path(self._data_dir, table_name)

    def table(self, table_name: str) -> DataFrame:
        """Read a source table."""
        return read_table(self._spark, self._data_dir, table_name)

    def path(self, name: str) -> str:
        """Return the path of ``name`` within the workspace."""
        return f"{self.root}/{name}"

    def copy_offline(self) -> CalendarTable:
        """Copy ``stored_features`` into the workspace, partitioned by year and month."""
        store = CalendarTable(self._spark, self.path("offline"))
        store.replace(self.table("stored_features"))
        return store

    def copy_online(self) -> Snapshot:
        """Copy ``online_features`` into the workspace as a snapshot that can be overwritten."""
        snapshot = Snapshot(self._spark, self.path("online"))
        snapshot.write(self.table("online_features"))
        return snapshot

    def copy_registry(self) -> ModelRegistry:
        """Copy ``model_registry`` and ``model_trees`` into the workspace."""
        return ModelRegistry(self._spark, self._data_dir).copy_to(self.path("registry"))
