"""A crash-safe commit protocol for Parquet directories that keeps them readable by any Parquet reader.

A commit consists of new files and a list of the files they supersede. New files are written once, under ``_staged``,
which readers ignore. The commit is then marked ready, the new files are moved into the table, and the superseded files
are moved to ``_retired`` until a retention policy deletes them. Only files published by the same writer, such as a
running stream's earlier batches, are deleted immediately. If a job fails before writing the ready marker, the table is
unchanged. If it fails afterwards, the next writer completes the commit. Concurrent writers are not supported.
"""

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrameWriter, SparkSession

from peakcast.files import (
    FileSystemClient,
    WrittenFileTracker,
    OwnFolder,
    path_basename,
    parent_path,
)

_STAGED = "_staged"
_RETIRED = "_retired"
_READY = "_READY"
_SUPERSEDED = "_SUPERSEDED"

# Called before each new file is published, with the number of files remaining.
ProgressCallback = Callable[[int], None]


class Publisher:
    """Stages and publishes changes to the table at ``root``, partitioned by the columns in ``parts``."""

    def __init__(
        self, spark: SparkSession, root: str, parts: Sequence[str] = ()
    ) -> None:
        self._spark = spark
        self._root = root
        self._files = FileSystemClient(spark, root)
        self._levels = [f"{col_name}=*" for col_name in parts]
        self._published = WrittenFileTracker(spark, root)

    def files(self, pattern: str = "*.parquet") -> list[str]:
        """List the table's data files, relative to its root."""
        return [
            self.relative(path)
            for path in self._files.glob("/".join([self._root, *self._levels, pattern]))
        ]

    def relative(self, path: str) -> str:
        """Return a data file's path relative to the table root."""
        return "/".join(path.split("/")[-len(self._levels) - 1 :])

    def current_paths(self) -> list[str]:
        """List the current data file paths, accounting for commits that are ready but not yet published."""
        pending_dirs = self._pending()
        superseded_files = {
            file
            for staging_path in pending_dirs
            for file in self._superseded(staging_path)
        }
        pending_files = [
            path
            for staging_path in pending_dirs
            for path in self._new_files(staging_path)
        ]
        return [
            f"{self._root}/{file}"
            for file in self.files()
            if file not in superseded_files
        ] + pending_files

    def stage(self, writer: DataFrameWriter, prefix: str) -> OwnFolder:
        """Stage new files without changing the table. Their published names will start with ``prefix``.

        The writer may partition by one column beyond ``parts``. This splits the files but adds no table partition level.
        """
        staging_dir = OwnFolder(self._spark, f"{self._root}/{_STAGED}", prefix)
        try:
            writer.parquet(staging_dir.path)
        except Exception:
            staging_dir.remove()
            raise
        return staging_dir

    def commit(
        self,
        staging_dir: OwnFolder,
        superseded_files: Iterable[str] = (),
        progress: ProgressCallback | None = None,
    ) -> None:
        """Publish the staged files, replacing ``superseded_files``."""
        self._files.write_text(
            f"{staging_dir.path}/{_SUPERSEDED}", "\n".join(superseded_files)
        )
        self._files.touch(f"{staging_dir.path}/{_READY}")
        self._published.add(self._publish(staging_dir.path, progress))
        staging_dir.remove()

    def replace(self, writer: DataFrameWriter, prefix: str) -> None:
        """Stage and publish new files, replacing all current files."""
        staging_dir = self.stage(writer, prefix)
        self.finish_pending()
        self.commit(staging_dir, self.files())

    def finish_pending(self) -> None:
        """Complete any commits that an interrupted job had marked ready."""
        for staging_path in self._pending():
            self._publish(staging_path)

    def _pending(self) -> list[str]:
        return [
            parent_path(marker)
            for marker in self._files.glob(f"{self._root}/{_STAGED}/*/{_READY}")
        ]

    def _superseded(self, staging_path: str) -> list[str]:
        return self._files.read_text(f"{staging_path}/{_SUPERSEDED}").splitlines()

    def _new_files(self, staging_path: str) -> dict[str, str]:
        """Map each staged file to its destination path in the table."""
        prefix = path_basename(staging_path).partition("-")[0]
        depth = len(self._levels)
        destinations = {}
        for patterns in (
            [*self._levels, "*.parquet"],
            [*self._levels, "*=*", "*.parquet"],
        ):
            for path in self._files.glob("/".join([staging_path, *patterns])):
                segments = path.split("/")[-len(patterns) :]
                file_name = "-".join(
                    [
                        prefix,
                        *(segment.rpartition("=")[2] for segment in segments[depth:]),
                    ]
                )
                destinations[path] = "/".join(
                    [self._root, *segments[:depth], file_name]
                )
        return destinations

    def _publish(
        self, staging_path: str, progress: ProgressCallback | None = None
    ) -> Iterable[str]:
        destinations = self._new_files(staging_path)
        self._files.move_all(destinations, progress)
        if superseded_files := set(self._superseded(staging_path)):
            self._published.remove_among(
                f"{self._root}/{file}" for file in superseded_files
            )
            retired_path = f"{self._root}/{_RETIRED}/{path_basename(staging_path)}"
            remaining_files = superseded_files.intersection(self.files())
            self._files.move_all(
                {
                    f"{self._root}/{file}": f"{retired_path}/{file}"
                    for file in remaining_files
                }
            )
        self._files.move(f"{staging_path}/{_READY}", f"{staging_path}/_PUBLISHED")
        return destinations.values()
