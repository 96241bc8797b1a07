"""File system utilities for operations other than reading and writing DataFrames.

All calls use Hadoop's ``FileSystem`` API, so they work on any location that Spark can read.
"""

import re
import uuid
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing
from datetime import UTC, datetime

from pyspark.sql import SparkSession

_CONCURRENT_MOVES = 16


class FileSystemClient:
    """Client for the Hadoop file system that contains ``location``."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._path(location).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    @staticmethod
    def parquet_schema(spark: SparkSession, uri: str) -> str:
        """Return the Parquet footer schema as a string. Unlike Spark's schema inference, this supports all types."""
        jvm = spark._jvm
        conf = spark._jsparkSession.sessionState().newHadoopConf()
        path = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(uri))
        parquet = jvm.org.apache.parquet.hadoop
        with closing(
            parquet.ParquetFileReader.open(
                parquet.util.HadoopInputFile.fromPath(path, conf)
            )
        ) as reader:
            return reader.getFileMetaData().getSchema().toString()

    def address(self, path: str) -> str:
        """Return the path as a fully qualified URI, the form Spark uses for its input files."""
        return self._system.makeQualified(self._path(path)).toUri().toString()

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        return self._system.isFile(self._path(path))

    def glob(self, pattern: str) -> list[str]:
        """Return the full paths that match ``pattern``, sorted."""
        return sorted(
            status.getPath().toString()
            for status in self._system.globStatus(self._path(pattern)) or ()
        )

    def make_folder(self, path: str) -> None:
        self._system.mkdirs(self._path(path))

    def touch(self, path: str) -> None:
        """Create an empty marker file."""
        self._system.create(self._path(path)).close()

    def write_text(self, path: str, text: str) -> None:
        with closing(self._system.create(self._path(path))) as file:
            file.write(text.encode())

    def read_text(self, path: str) -> str:
        with closing(self._system.open(self._path(path))) as file:
            return file.readAllBytes().decode()

    def move_all(
        self,
        targets: Mapping[str, str],
        on_progress: Callable[[int], None] | None = None,
    ) -> None:
        """Move files concurrently. Before each submission, call ``on_progress`` with the number not yet submitted."""
        futures = []
        with ThreadPoolExecutor(_CONCURRENT_MOVES) as pool:
            for source, target in targets.items():
                if on_progress:
                    on_progress(len(targets) - len(futures))
                futures.append(pool.submit(self.move, source, target))
        for future in futures:
            future.result()

    def move(self, source: str, target: str) -> None:
        """Move a file, raising ``FileExistsError`` if the target already exists."""
        destination = self._path(target)
        if self._system.exists(destination):
            raise FileExistsError(target)
        self._system.mkdirs(destination.getParent())
        if not self._system.rename(self._path(source), destination):
            raise OSError(f"could not move {source} to {target}")


class OwnFolder(FileSystemClient):
    """A temporary directory whose unique name makes it safe to delete."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        super().__init__(spark, parent)
        self.path = f"{parent}/{prefix}-{uuid.uuid4().hex}"

    def __enter__(self) -> "OwnFolder":
        return self

    def __exit__(self, *_: object) -> None:
        self.remove()

    def remove(self) -> None:
        self._system.delete(self._path(self.path), True)


class WrittenFileTracker(FileSystemClient):
    """Tracks the individual files written by this run, which are therefore safe to delete."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        super().__init__(spark, location)
        self._own: set[str] = set()

    def add(self, paths: Iterable[str]) -> None:
        self._own.update(paths)

    def remove_among(self, paths: Iterable[str]) -> None:
        """Delete the given paths that this run wrote, ignoring untracked ones."""
        for path in self._own.intersection(paths):
            self._system.delete(self._path(path), False)
            self._own.remove(path)


def path_basename(path: str) -> str:
    """Return the last component of a path."""
    return path.rstrip("/").rpartition("/")[2]


def parent_path(path: str) -> str:
    """Return the parent directory of a path."""
    return path.rstrip("/").rpartition("/")[0]


def validate_name(name: str) -> str:
    """Check that a run or batch name is safe to use in a path, and return it."""
    if not re.fullmatch(r"[A-Za-z0-9_]+", name):
        raise ValueError(
            f"a run or batch name may hold only letters, digits and underscores: {name!r}"
        )
    return name


def resolve_run_name(name: str | None = None) -> str:
    """Return the validated run name, or generate one that sorts by start time."""
    return validate_name(
        name or f"{datetime.now(UTC):%Y%m%d_%H%M%S}_{uuid.uuid4().hex[:8]}"
    )


def require_locations(
    spark: SparkSession, inputs: dict[str, str | None], outputs: dict[str, str | None]
) -> None:
    """Fail fast if a location is not set or an input does not exist."""
    for role, location in (inputs | outputs).items():
        if not location:
            raise ValueError(f"the {role} location is not set")
    for role, location in inputs.items():
        if not FileSystemClient(spark, location).glob(location):
            raise FileNotFoundError(f"the {role} location does not exist: {location}")
