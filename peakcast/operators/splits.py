"""Time-based splits of the feature table that prevent future data from leaking into training.

Labels look one horizon ahead, so training data always ends one horizon before the evaluation data. Split boundaries
are computed from the table's first and last timestamp and used as literals, which enables predicate pushdown.
"""

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, inline, lit, struct, when

from peakcast.functions.times import floor_time, time_literal
from peakcast.functions.values import is_finite
from peakcast.operators.calendar import time_slice
from peakcast.operators.joins import join_per_key
from peakcast.session import create_literal_df
from peakcast.spec import FEATURES, HORIZON, LABEL, MINUTE

TEST_FRACTION = 0.2
FOLDS = 5


@dataclass(frozen=True)
class Holdout:
    """A holdout split into train, gap and test periods. ``test_start`` is None for an empty table."""

    test_start: datetime | None
    gap: timedelta = HORIZON

    @classmethod
    def of(
        cls,
        df: DataFrame,
        test_fraction: float = TEST_FRACTION,
        gap: timedelta = HORIZON,
    ) -> "Holdout":
        """Hold out the last ``test_fraction`` of the time range across all sensors."""
        return cls(df.agg(_test_start(test_fraction)).collect()[0][0], gap)

    @property
    def is_test(self) -> Column:
        return col("time") >= time_literal(self.test_start)

    @property
    def is_train(self) -> Column:
        return col("time") < time_literal(self.test_start) - lit(self.gap)

    def train(self, df: DataFrame) -> DataFrame:
        """Return the training rows, pruning later partitions."""
        return (
            time_slice(df, end=self.test_start - self.gap)
            if self.test_start
            else df.limit(0)
        )

    def test(self, df: DataFrame) -> DataFrame:
        """Return the test rows, pruning earlier partitions."""
        return time_slice(df, self.test_start) if self.test_start else df.limit(0)

    def assign(self, df: DataFrame) -> DataFrame:
        """Add ``split_name``: 'train', 'gap' or 'test'."""
        return df.withColumn(
            "split_name", _split_name(time_literal(self.test_start), self.gap)
        )

    def train_and_test(self, df: DataFrame) -> DataFrame:
        """Return the training and test rows with their ``split_name``, excluding the gap."""
        return self.assign(df.filter(self.is_train | self.is_test))


@dataclass(frozen=True)
class Fold:
    """A walk-forward fold that trains before ``train_end`` and validates from ``val_start`` through ``val_end``."""

    fold: int
    val_start: datetime
    val_end: datetime
    train_end: datetime

    @property
    def role(self) -> Column:
        """Each row's role in this fold: 'train', 'val', or null if unused."""
        time = col("time")
        is_val = time.between(time_literal(self.val_start), time_literal(self.val_end))
        return when(time < time_literal(self.train_end), "train").when(is_val, "val")


def get_train_split(df: DataFrame) -> DataFrame:
    """Return the training rows of the default holdout split."""
    return Holdout.of(df).train(df)


def split_each_series(
    df: DataFrame,
    keys: Sequence[str],
    test_fraction: float = TEST_FRACTION,
    gap: timedelta = HORIZON,
) -> DataFrame:
    """Split like ``Holdout.train_and_test``, but hold out the end of each series' own time range."""
    test_starts_df = df.groupBy(*keys).agg(
        _test_start(test_fraction).alias("_test_start")
    )
    split_name = _split_name(col("_test_start"), gap)
    assigned_df = join_per_key(df, test_starts_df, keys, "left").withColumn(
        "split_name", split_name
    )
    return assigned_df.filter(col("split_name") != "gap").drop("_test_start")


def walk_forward_folds(
    train_df: DataFrame, num_folds: int = FOLDS, gap: timedelta = HORIZON
) -> list[Fold]:
    """Return folds, newest first, whose consecutive validation periods cover the second half of the time range."""
    first_time, val_end = train_df.agg(F.min("time"), F.max("time")).collect()[0]
    if first_time is None:
        return []
    val_duration = (val_end - first_time) // (2 * num_folds)
    folds = []
    while len(folds) < num_folds:
        val_start = (val_end - val_duration).replace(second=0, microsecond=0)
        folds.append(Fold(len(folds), val_start, val_end, val_start - gap))
        val_end = val_start - MINUTE
    return folds


def assign_folds(df: DataFrame, folds: Sequence[Fold]) -> DataFrame:
    """Explode each row into one per fold that uses it, adding ``fold`` and ``fold_role``. Needs no join or shuffle."""
    fold_roles = array(*(struct(lit(fold.fold), fold.role) for fold in folds))
    exploded_df = df.select(
        "*", inline(fold_roles.cast("array<struct<fold int, fold_role string>>"))
    )
    return exploded_df.filter(col("fold_role").isNotNull())


def summarize_folds(train_df: DataFrame, folds: Sequence[Fold]) -> DataFrame:
    """Return each fold's bounds and its training and validation row counts, which may be 0."""
    schema = "fold int, val_start timestamp_ntz, val_end timestamp_ntz, train_end timestamp_ntz"
    row_counts_df = (
        assign_folds(train_df, folds)
        .groupBy("fold")
        .agg(
            *(
                count_if(col("fold_role") == role).alias(f"{role}_rows")
                for role in ("train", "val")
            )
        )
    )
    return (
        create_literal_df(train_df.sparkSession, map(asdict, folds), schema)
        .join(row_counts_df, "fold", "left")
        .fillna(0)
    )


def filter_valid_labels(df: DataFrame, label_col: str = LABEL) -> DataFrame:
    """Keep the rows with a finite, non-negative label, as required by Tweedie loss and log error."""
    return df.filter((col(label_col) >= 0) & is_finite(col(label_col)))


def feature_vector(feature_cols: Sequence[str] = FEATURES) -> Column:
    """Assemble the features into an array of doubles, in the order the model expects."""
    return array(*(col(name).cast("double") for name in feature_cols))


def _test_start(test_fraction: float) -> Column:
    first_time = F.min("time")
    last_time = F.max("time")
    return floor_time(last_time - (last_time - first_time) * test_fraction)


def _split_name(test_start: Column, gap: timedelta) -> Column:
    time = col("time")
    return (
        when(time >= test_start, "test")
        .when(time < test_start - lit(gap), "train")
        .otherwise("gap")
    )
