"""The model registry: a table of model versions and a table of their trees, stored in one directory."""

from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, coalesce, col, desc, lit, when

from peakcast.files import FileSystemClient
from peakcast.functions.times import time_literal
from peakcast.models.forecaster import Forecaster
from peakcast.models.params import MAX_ROUNDS
from peakcast.models.trees import Node
from peakcast.schemas import MODEL_TREE_SCHEMA, MODEL_VERSION_SCHEMA
from peakcast.session import create_literal_df
from peakcast.sources.snapshot import Snapshot
from peakcast.sources.tables import table_path

LATEST, PRODUCTION = "latest", "production"
MODEL_NAME = "peak-forecaster"

# Maximum number of trees loaded at once, about 100 MB at depth 6. They are sent to every executor.
MAX_LOADED_TREES = 32_000
VERSIONS_PER_LOAD = MAX_LOADED_TREES // MAX_ROUNDS


@dataclass(frozen=True)
class ModelVersion:
    """A registered model and its metadata. ``round_numbers`` has one entry per tree."""

    version: int
    run_id: str | None
    created_at: datetime
    forecaster: Forecaster
    round_numbers: tuple[int, ...]


def has_alias(alias: str) -> Column:
    """Return a predicate for versions whose aliases contain an exact match for ``alias``."""
    return array_contains("aliases", alias)


def aliases_after_challenge(promoted: bool) -> list[str]:
    """Return the aliases for the latest version after champion/challenger evaluation."""
    return [LATEST, PRODUCTION] if promoted else [LATEST]


class ModelRegistry:
    """Reads and updates the registry at ``root``. An alias resolves to the highest version that lists it."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.root = root.rstrip("/")
        self._spark = spark
        self._versions = Snapshot(
            spark, table_path(root, "model_registry"), MODEL_VERSION_SCHEMA
        )
        self._trees_path = table_path(root, "model_trees")
        self._loaded: dict[int, ModelVersion] = {}

    def versions(self) -> DataFrame:
        """Read the model versions table (``schemas.MODEL_VERSION_SCHEMA``)."""
        return self._versions.read()

    def trees(self) -> DataFrame:
        """Read the model trees table (``schemas.MODEL_TREE_SCHEMA``)."""
        if not FileSystemClient(self._spark, self._trees_path).exists(self._trees_path):
            return create_literal_df(self._spark, [], MODEL_TREE_SCHEMA)
        return (
            self._spark.read.schema(MODEL_TREE_SCHEMA)
            .option("recursiveFileLookup", True)
            .parquet(self._trees_path)
        )

    def run_dir(self, run_id: str) -> str:
        """Return the artifact directory of a training run."""
        return f"{self.root}/runs/{run_id}"

    def production(self) -> ModelVersion | None:
        """Load the current production model, if there is one."""
        return self.highest(has_alias(PRODUCTION))

    def promotions(
        self, start: datetime | None, end: datetime | None
    ) -> dict[int, datetime]:
        """Map each version that may have been in production in a time range to its creation time. Loads no trees."""
        version = col("model_version")
        created_at = col("created_at")
        promoted_df = self.versions().filter(
            has_alias(PRODUCTION) & (created_at <= time_literal(end))
        )
        version_at_start = (
            promoted_df.filter(created_at <= time_literal(start))
            .agg(F.max(version))
            .scalar()
        )
        return dict(
            promoted_df.filter(coalesce(version >= version_at_start, lit(True)))
            .select(version, created_at)
            .collect()
        )

    def highest(self, condition: Column | None = None) -> ModelVersion | None:
        """Load the highest version, optionally restricted to those matching ``condition``."""
        return next(iter(self.load(condition, count=1)), None)

    def load(
        self, condition: Column | None = None, count: int | None = None
    ) -> list[ModelVersion]:
        """Load the versions matching ``condition`` in descending order, optionally limited to ``count``.

        Trees are immutable, so those from the previous call are cached. A stream can call this before every batch.
        """
        versions_df = (
            self.versions() if condition is None else self.versions().filter(condition)
        )
        sorted_df = (
            versions_df.drop("aliases", "metrics")
            .coalesce(1)
            .orderBy(desc("model_version"))
        )
        rows = sorted_df.collect() if count is None else sorted_df.take(count)
        uncached_rows = [row for row in rows if row.model_version not in self._loaded]
        trees = (
            self._load_trees([row.model_version for row in uncached_rows])
            if uncached_rows
            else []
        )
        cache = self._loaded | {
            row.model_version: _build_model_version(row, trees) for row in uncached_rows
        }
        self._loaded = {row.model_version: cache[row.model_version] for row in rows}
        return list(self._loaded.values())

    def in_batches(self, size: int = VERSIONS_PER_LOAD) -> Iterator[list[ModelVersion]]:
        """Yield all versions in batches of at most ``size``."""
        batch = self.load(count=size)
        yield batch
        while len(batch) == size:
            batch = self.load(col("model_version") < batch[-1].version, size)
            yield batch

    def register(
        self,
        model: Forecaster,
        aliases: list[str],
        run_id: str | None,
        metrics: dict[str, float],
        created_at: datetime | None = None,
    ) -> int:
        """Register the model as the next version and return its version number.

        The trees are written first, so a version is never visible without them.
        """
        version = (
            self.versions()
            .agg(coalesce(F.max("model_version") + 1, lit(0)))
            .collect()[0][0]
        )
        # Tree IDs encode the version in their upper 32 bits, which keeps them unique without a counter.
        tree_rows = (
            {
                "tree_id": (version << 32) + round_no,
                "model_version": version,
                "round_no": round_no,
                "nodes": tree,
            }
            for round_no, tree in enumerate(model.trees)
        )
        trees_snapshot = Snapshot(
            self._spark, f"{self._trees_path}/v{version}", MODEL_TREE_SCHEMA
        )
        trees_snapshot.write(
            create_literal_df(self._spark, tree_rows, MODEL_TREE_SCHEMA).coalesce(1)
        )
        row = {
            "model_version": version,
            "model_name": MODEL_NAME,
            "aliases": aliases,
            "created_at": created_at or datetime.now(UTC).replace(tzinfo=None),
            "run_id": run_id,
            "metrics": list(metrics.items()),
            "trained_through": model.trained_through,
            "tweedie_variance_power": model.tweedie_variance_power,
            "base_score": model.base_score,
        }
        self._versions.write(
            self.versions()
            .unionByName(create_literal_df(self._spark, [row], MODEL_VERSION_SCHEMA))
            .coalesce(1)
        )
        return version

    def set_aliases(self, version: int, aliases: list[str]) -> None:
        """Replace the aliases of a version in place."""
        updated_aliases = when(col("model_version") == version, lit(aliases)).otherwise(
            col("aliases")
        )
        self._versions.write(self.versions().withColumn("aliases", updated_aliases))

    def copy_to(self, root: str) -> "ModelRegistry":
        """Copy the registry to a new location."""
        target = ModelRegistry(self._spark, root)
        self.trees().write.parquet(target._trees_path)
        target._versions.write(self.versions())
        return target

    def _load_trees(self, versions: list[int]) -> list[dict]:
        trees_df = self.trees().filter(col("model_version").isin(versions))
        trees = (
            trees_df.orderBy("round_no", "tree_id")
            .limit(MAX_LOADED_TREES + 1)
            .toArrow()
            .to_pylist()
        )
        if len(trees) > MAX_LOADED_TREES:
            raise ValueError(
                f"versions {versions} have more than {MAX_LOADED_TREES} trees"
            )
        return trees


def _build_model_version(row: Row, trees: list[dict]) -> ModelVersion:
    version_trees = [
        tree for tree in trees if tree["model_version"] == row.model_version
    ]
    nodes = [[Node(**node) for node in tree["nodes"]] for tree in version_trees]
    forecaster = Forecaster(
        row.base_score, row.tweedie_variance_power, nodes, row.trained_through
    )
    round_numbers = tuple(tree["round_no"] for tree in version_trees)
    return ModelVersion(
        row.model_version, row.run_id, row.created_at, forecaster, round_numbers
    )
