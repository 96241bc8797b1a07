"""A Parquet table partitioned as ``year=Y/month=M``, such as the offline feature table.

Any Parquet reader can read it. Changes are staged and then published; see ``publication`` for the commit protocol.
"""

from collections.abc import Callable, Sequence
from contextlib import ExitStack
from datetime import datetime
from itertools import accumulate
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    dayofmonth,
    greatest,
    least,
    lit,
    pmod,
    xxhash64,
)

from peakcast.files import FileSystemClient, OwnFolder, validate_name, path_basename
from peakcast.operators.calendar import MONTHS, period_number, time_slice, with_calendar
from peakcast.schemas import FEATURE_SCHEMA
from peakcast.scratch import checkpoint_to_storage
from peakcast.session import create_literal_df
from peakcast.sources.publication import ProgressCallback, Publisher
from peakcast.sources.single_series import scan_parquet

_COMPACTED_FILE_BYTES = 100 * 2**20
# Each file is sorted by one task. Rows can compress to a few bytes, so file size alone doesn't bound task memory.
_COMPACTED_FILE_ROWS = 1_000_000
# Parquet v2 delta-encodes timestamps, which is very compact for sorted data.
_WRITE_OPTIONS = {"compression": "zstd", "parquet.writer.version": "v2"}


class CalendarTable:
    """Reads and writes the date-partitioned table at ``root``. Rejects a location with any other layout.

    Args:
        schema: Table schema, excluding partition columns. Files are sorted by the first column and the time column.
        parts: Partition columns: ``MONTHS``, or ``DAYS`` for a table whose recent rows are queried often.
        time: Timestamp column from which the partition values are derived.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: str = FEATURE_SCHEMA,
        parts: Sequence[str] = MONTHS,
        time: str = "time",
    ) -> None:
        self.root = root.rstrip("/")
        self._spark = spark
        self._schema = schema
        self._parts = parts
        self._time = time
        self._files = FileSystemClient(spark, root)
        self._publisher = Publisher(spark, self.root, parts)
        if not self._has_own_layout():
            raise ValueError(
                f"{root} holds something other than a table in folders by {', '.join(parts)}"
            )

    def create(self) -> "CalendarTable":
        """Create an empty table if it does not exist."""
        self._files.make_folder(self.root)
        return self

    def read(
        self,
        start: datetime | None = None,
        end: datetime | None = None,
        closed: str = "left",
    ) -> DataFrame:
        """Read a time range, as defined by ``time_slice``. Partitions outside the range are pruned."""
        return time_slice(self._scan(), start, end, self._time, closed)

    def read_around(self, source: DataFrame | OwnFolder) -> DataFrame:
        """Read the partitions that ``source`` maps to, without partition columns. No other partitions are listed.

        ``source`` may also be a staged batch, whose partitions are taken from its paths without reading its data.
        """
        if isinstance(source, OwnFolder):
            staged_paths = self._files.glob(
                "/".join([source.path, *(f"{col_name}=*" for col_name in self._parts)])
            )
            partition_segments = (
                path.split("/")[-len(self._parts) :] for path in staged_paths
            )
        else:
            partitions = (
                with_calendar(source, self._parts, self._time)
                .select(*self._parts)
                .distinct()
                .collect()
            )
            partition_segments = (
                [f"{col_name}={row[col_name]}" for col_name in self._parts]
                for row in partitions
            )
        paths = ("/".join([self.root, *segments]) for segments in partition_segments)
        return self._read_paths([path for path in paths if self._files.exists(path)])

    def read_batch(self, batch_name: str) -> DataFrame:
        """Read the rows appended under ``batch_name``."""
        return self._scan(pathGlobFilter=f"{_batch_prefix(batch_name)}-part-*")

    def has_batch(self, batch_name: str) -> bool:
        """Return whether any rows were appended under ``batch_name``. Rewriting their files discards the name."""
        return bool(self._publisher.files(f"{_batch_prefix(batch_name)}-part-*"))

    def replace(self, df: DataFrame, by_period: bool = False) -> None:
        """Overwrite the table with ``df``. A new table has no data to protect, so it is written without staging.

        Set ``by_period`` to skip the shuffle when each partition of ``df`` already covers a short time range.
        """
        self.finish_pending()
        writer = self._laid_out(df, by_period=by_period)
        if old_files := self._publisher.files():
            self._rewrite(writer, old_files)
        else:
            writer.mode("append").parquet(self.root)

    def append(self, df: DataFrame, batch_name: str) -> None:
        """Append ``df`` as new files named after ``batch_name``, leaving existing files unchanged."""
        self.commit_batch(self.stage_batch(df, batch_name))

    def stage_batch(
        self, df: DataFrame, batch_name: str, by_period: bool = False
    ) -> OwnFolder:
        """Write a batch to a staging directory without changing the table. This is the first phase of ``append``."""
        return self._publisher.stage(
            self._laid_out(df, by_period=by_period), _batch_prefix(batch_name)
        )

    def read_staged(self, staging_dir: OwnFolder) -> DataFrame:
        """Read a staged batch, without partition columns. The result is valid until the batch is published."""
        return self._read_paths([staging_dir.path]).drop(*self._parts)

    def commit_batch(
        self, staging_dir: OwnFolder, progress: ProgressCallback | None = None
    ) -> None:
        """Move a staged batch's files into the table. This is the second phase of ``append``."""
        self.finish_pending()
        self._publisher.commit(staging_dir, progress=progress)

    def merge(self, df: DataFrame, merge_fn: Callable[[DataFrame], DataFrame]) -> None:
        """Overwrite the partitions that ``df`` maps to with ``merge_fn`` applied to their existing rows."""
        self.finish_pending()
        existing_df = self.read_around(df)
        self._rewrite(
            self._laid_out(merge_fn(existing_df)),
            self._relative(existing_df.inputFiles()),
        )

    def upsert(
        self,
        source: DataFrame | OwnFolder,
        keys: Sequence[str],
        kept_apart: str | None = None,
    ) -> None:
        """Upsert rows, replacing all existing rows with the same keys. Only files with a matching key are rewritten.

        ``source`` is either a materialized DataFrame or a staged batch, whose files are published unchanged.
        ``kept_apart`` names an extra column that splits the output but isn't stored. Each value gets its own files,
        separate from existing rows. In that case ``source`` is staged first, so it need not be materialized.
        """
        self.finish_pending()
        with ExitStack() as cleanup_stack:
            staging_dir = source if isinstance(source, OwnFolder) else None
            if kept_apart and not staging_dir:
                staging_dir = self._publisher.stage(
                    self._laid_out(source, kept_apart), "rewrite"
                )
                cleanup_stack.callback(staging_dir.remove)
            source = self.read_staged(staging_dir) if staging_dir else source
            min_time, max_time = source.agg(
                F.min(self._time), F.max(self._time)
            ).first()
            if min_time is None:
                if staging_dir:
                    staging_dir.remove()
                return
            existing_df, source_keys_df, matched_files = (
                self.read_around(staging_dir or source),
                source.select(*keys),
                [],
            )
            if existing_df.inputFiles():
                candidates_df = time_slice(
                    existing_df, min_time, max_time, self._time, "both"
                ).select(*keys, "_metadata.file_path")
                matched_files_df = (
                    candidates_df.join(source_keys_df, list(keys), "left_semi")
                    .select("file_path")
                    .distinct()
                )
                matched_files = self._relative(
                    [path for (path,) in matched_files_df.collect()]
                )
            superseded_df = self._read_paths(
                [f"{self.root}/{file}" for file in matched_files]
            )
            unmatched_df = superseded_df.join(source_keys_df, list(keys), "left_anti")
            if not staging_dir:
                self._rewrite(
                    self._laid_out(source.unionByName(unmatched_df)), matched_files
                )
                return
            if matched_files:
                retained_df = unmatched_df.withColumn("origin", lit("carried"))
                self._laid_out(retained_df, "origin").mode("append").parquet(
                    staging_dir.path
                )
            cleanup_stack.pop_all()
        self._publisher.commit(staging_dir, matched_files)

    def compact(
        self, since: datetime | None = None, file_rows: int = _COMPACTED_FILE_ROWS
    ) -> None:
        """Compact small files and drop exact duplicates in the partition containing ``since`` and all later ones.

        Targets up to about ``file_rows`` rows per file, but never increases a partition's file count.
        """
        self.finish_pending()
        partition_filter = period_number(self._parts) >= period_number(
            self._parts, since or datetime.min
        )
        df = self.read().filter(partition_filter)
        file_stats_df = checkpoint_to_storage(
            df.groupBy(
                *self._parts, "_metadata.file_path", "_metadata.file_size"
            ).count()
        )
        target_file_count = greatest(
            F.sum("file_size") / _COMPACTED_FILE_BYTES, F.sum("count") / file_rows
        )
        # Safe to collect: there is only one row per date partition.
        partitions = (
            file_stats_df.groupBy(*self._parts)
            .agg(least(count("*"), ceil(target_file_count)).alias("_files"))
            .collect()
        )
        if not partitions:
            return
        *offsets, file_count = accumulate(
            (row["_files"] for row in partitions), initial=0
        )
        file_ranges = (
            row.asDict() | {"_first": offset}
            for row, offset in zip(partitions, offsets, strict=True)
        )
        schema = ", ".join(
            f"{col_name} int" for col_name in (*self._parts, "_files", "_first")
        )
        joined_df = df.join(
            broadcast(create_literal_df(self._spark, file_ranges, schema)),
            list(self._parts),
        )
        # Use one task per output file. Hashing by series and day sends duplicates to the same file.
        file_id = col("_first") + pmod(
            xxhash64(df.columns[0], dayofmonth(self._time)), "_files"
        )
        assigned_df = joined_df.select(*df.columns, file_id.cast("int").alias("_file"))
        # Deduplicate using the sort that the write already needs. ``distinct`` would buffer the rows two more times.
        dedup_window = Window.partitionBy(
            *dict.fromkeys(
                (*self._parts, df.columns[0], self._time, *assigned_df.columns)
            )
        )
        row_number = F.row_number().over(dedup_window.orderBy("_file"))
        ranked_df = assigned_df.repartitionById(file_count, "_file").withColumn(
            "_copy", row_number
        )
        deduplicated_df = ranked_df.filter("_copy = 1").select(df.columns)
        self._rewrite(
            self._writer(deduplicated_df),
            self._relative(
                [path for (path,) in file_stats_df.select("file_path").collect()]
            ),
        )

    def finish_pending(self) -> None:
        """Complete any commits that an interrupted job had marked ready."""
        self._publisher.finish_pending()

    def _has_own_layout(self) -> bool:
        """Check that each level down to the latest partition has the expected partition column, and the leaf has none."""
        directory = self.root
        for expected_col in (*self._parts, None):
            entries = [
                path
                for path in self._files.glob(f"{directory}/*")
                if not path_basename(path).startswith(("_", "."))
            ]
            found_cols = {
                name.partition("=")[0] if "=" in name else None
                for name in map(path_basename, entries)
            }
            if self._files.is_file(directory) or found_cols - {expected_col}:
                return False
            if not entries:
                break
            directory = entries[-1]
        return True

    def _rewrite(self, writer: DataFrameWriter, superseded_files: list[str]) -> None:
        self._publisher.commit(
            self._publisher.stage(writer, "rewrite"), superseded_files
        )

    def _relative(self, uris: list[str]) -> list[str]:
        return [self._publisher.relative(unquote(uri)) for uri in uris]

    def _laid_out(
        self, df: DataFrame, *split_cols: str, by_period: bool = False
    ) -> DataFrameWriter:
        """Build a partitioned writer. Rebalancing gives a small partition one file and splits a large one across tasks."""
        dated_df = with_calendar(df, self._parts, self._time)
        return self._writer(
            (
                dated_df
                if by_period
                else dated_df.hint("rebalance", *self._parts, *split_cols)
            ),
            *split_cols,
        )

    def _writer(self, df: DataFrame, *split_cols: str) -> DataFrameWriter:
        partition_cols = (*self._parts, *split_cols)
        sorted_df = df.sortWithinPartitions(*partition_cols, df.columns[0], self._time)
        return sorted_df.write.options(**_WRITE_OPTIONS).partitionBy(*partition_cols)

    def _scan(self, **options: str) -> DataFrame:
        df = scan_parquet(self._spark, self._schema, self.root, **options)
        # Partition discovery finds no partition columns in an empty table.
        partition_exprs = {
            name: col(name) if name in df.columns else lit(None) for name in self._parts
        }
        return df.withColumns(
            {name: expr.cast("int") for name, expr in partition_exprs.items()}
        )

    def _read_paths(self, paths: list[str]) -> DataFrame:
        return (
            scan_parquet(self._spark, self._schema, *paths)
            if paths
            else create_literal_df(self._spark, [], self._schema)
        )


def in_batch(batch_name: str) -> Column:
    """Return a predicate matching the rows of ``CalendarTable.read`` that were appended under ``batch_name``."""
    return col("_metadata.file_name").startswith(f"{_batch_prefix(batch_name)}-part-")


def _batch_prefix(batch_name: str) -> str:
    return f"batch_{validate_name(batch_name)}"
