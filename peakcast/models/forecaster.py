"""The trained forecasting model and column expressions for its predictions."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, expr, lit

from peakcast.models.trees import Batch, Node, Tree, sum_leaf_values
from peakcast.schemas import SAVED_MODEL_SCHEMA


@dataclass(frozen=True)
class Forecaster:
    """A boosted tree ensemble that predicts ``base_score * exp(sum of leaf values)``, in scaled units.

    Inference needs no shuffle. The trees are serialised with the task and evaluated on Arrow batches containing only
    the features they use. As SQL expressions, even a few thousand nodes would exceed the JVM's compilation limits.
    """

    base_score: float
    tweedie_variance_power: float
    trees: Sequence[Tree]
    trained_through: datetime | None = None

    @classmethod
    def of(cls, model_df: DataFrame) -> "Forecaster | None":
        """Build a model from a single-row ``schemas.SAVED_MODEL_SCHEMA`` DataFrame, or return None if it is empty."""
        records = model_df.limit(2).toArrow().to_pylist()
        if len(records) > 1:
            raise ValueError("the table holds several models; select one of them")
        if not records:
            return None
        (record,) = records
        trees = [[Node(**node) for node in tree] for tree in record["trees"]]
        return cls(
            record["base_score"],
            record["params"]["tweedie_variance_power"],
            trees,
            record["trained_through"],
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Forecaster | None":
        """Load the model that ``save_models`` wrote to ``path``."""
        return cls.of(spark.read.schema(SAVED_MODEL_SCHEMA).parquet(path))

    def prediction(self) -> Column:
        """Return the prediction as a column expression. Feature values may be null or NaN."""
        return predict_by_model_index([self], lit(0))

    def staged_predictions(self, tree_counts: Sequence[int]) -> Column:
        """Return an array of predictions using the first ``n`` trees, for each ``n`` in ascending ``tree_counts``."""
        base_score = self.base_score
        trees = self.trees
        features = _used_features([self])

        def predict(placeholder: pa.Array, *columns: pa.Array) -> pa.Array:
            batch = Batch.of(
                len(placeholder), dict(zip(features, columns, strict=True))
            )
            stage_sums = [
                sum_leaf_values(trees[start:end], batch)
                for start, end in pairwise([0, *tree_counts])
            ]
            offsets = np.arange(batch.size + 1, dtype=np.int32) * len(stage_sums)
            return pa.ListArray.from_arrays(
                offsets, base_score * np.exp(np.cumsum(stage_sums, axis=0).T.ravel())
            )

        return arrow_udf(predict, "array<double>")(lit(0), *_as_doubles(features))


def predict_by_model_index(models: Sequence[Forecaster], model_index: Column) -> Column:
    """Score each row with the model at ``model_index``. A null index gives a null prediction."""
    ensembles = [(model.base_score, model.trees) for model in models]
    features = _used_features(models)

    def predict(model_indices: pa.Array, *columns: pa.Array) -> pa.Array:
        predictions = np.full(len(model_indices), np.nan)
        for index in model_indices.drop_null().unique().to_pylist():
            base_score, trees = ensembles[index]
            mask = model_indices.to_numpy(zero_copy_only=False) == index
            batch = Batch.of(
                mask.sum(),
                dict(
                    zip(
                        features,
                        (column.filter(mask) for column in columns),
                        strict=True,
                    )
                ),
            )
            predictions[mask] = base_score * np.exp(sum_leaf_values(trees, batch))
        return pa.array(predictions, from_pandas=True)

    return arrow_udf(predict, "double")(model_index.cast("int"), *_as_doubles(features))


def save_models(models_df: DataFrame, path: str) -> None:
    """Write rows of ``Fits.models`` to a new folder: one Parquet row per model, with its parameters."""
    models_df.write.parquet(path)


def save_and_reload(model_df: DataFrame, path: str) -> Forecaster | None:
    """Save a single fitted model to ``path`` and load it back."""
    save_models(model_df, path)
    return Forecaster.load(model_df.sparkSession, path)


def with_prediction(df: DataFrame, model: Forecaster | None) -> DataFrame:
    """Add a ``prediction`` column. Return an empty DataFrame if ``model`` is None."""
    if model is None:
        return df.limit(0).withColumn("prediction", lit(None).cast("double"))
    return df.withColumn("prediction", model.prediction())


def _used_features(models: Sequence[Forecaster]) -> list[str]:
    return sorted(
        {node.feature for model in models for tree in model.trees for node in tree}
        - {None}
    )


def _as_doubles(column_names: Sequence[str]) -> list[Column]:
    return [expr(f"double(`{name}`)") for name in column_names]
