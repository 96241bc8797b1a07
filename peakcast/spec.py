"""Units, class thresholds and the definition of the feature set."""

from dataclasses import dataclass
from datetime import timedelta

# Raw flux is in W/m^2. Features, labels and models use "scaled" flux: raw flux multiplied by this factor.
SCALE = 1e6

# Lower bounds of the flare classes, in scaled flux.
C_CLASS = 1.0
M_CLASS = 10.0
X_CLASS = 100.0

MINUTE = timedelta(minutes=1)


@dataclass(frozen=True)
class FeatureSpec:
    """Defines the input columns of a time series table and the features derived from them.

    Lengths are measured in grid steps. The defaults describe one-minute X-ray flux with a 24-hour forecast horizon.

    Attributes:
        keys: Columns that identify a series. Empty for a single-series table.
        time: Column of type ``timestamp_ntz``.
        value: Column of type ``double``; null indicates a missing or invalid measurement.
        step: Interval between grid slots, in whole seconds.
        fill_limit: Maximum number of steps to forward-fill during an outage.
        lags: Offsets of the lag features.
        window: Size of the trailing window for the maximum, mean, standard deviation and crossing count.
        horizon: Size of the label's look-ahead window.
        difference: Lag used for the first and second differences.
        min_fraction: Minimum fraction of non-null values in a window or horizon.
        crossing_level: Threshold whose upward crossings are counted.
        chunk_slots: Chunk size for splitting long series. Affects task size, not results.
    """

    keys: tuple[str, ...] = ("sensor_id",)
    time: str = "time"
    value: str = "xrsb_flux"
    step: timedelta = MINUTE
    fill_limit: int = 10
    lags: tuple[int, ...] = (15, 60, 120, 1440)
    window: int = 720
    horizon: int = 1440
    difference: int = 5
    min_fraction: float = 0.8
    crossing_level: float = C_CLASS
    label: str = "max_24h_la"
    difference_template: str = "deriv_{order}_{steps}"
    crossing_template: str = "roll_c_class_cross_{window}"
    chunk_slots: int = 28_800

    def __post_init__(self) -> None:
        if self.step <= timedelta(0) or self.step.microseconds:
            raise ValueError("step must be a positive, whole number of seconds")
        if (
            min(
                self.window, self.horizon, self.difference, self.chunk_slots, *self.lags
            )
            < 1
            or self.fill_limit < 0
        ):
            raise ValueError(
                "lengths must be positive, and fill_limit must not be negative"
            )
        if not 0 < self.min_fraction <= 1:
            raise ValueError("min_fraction must lie in (0, 1]")

    def min_count(self, window_size: int) -> int:
        """Return the minimum number of non-null values required in a window of ``window_size`` slots."""
        return max(1, int(window_size * self.min_fraction))

    @property
    def lookback(self) -> int:
        """Maximum lookback of any feature over the forward-filled series, in steps."""
        return max(self.window, 2 * self.difference, *self.lags)

    @property
    def raw_lookback(self) -> int:
        """Maximum lookback of any feature over the raw readings, in steps, including the forward-fill limit."""
        return self.lookback + self.fill_limit

    @property
    def raw_reaches(self) -> tuple[tuple[int, int], ...]:
        """Lookback ranges in which a raw reading can affect a feature, as (min, max) offsets."""
        contiguous_lookback = max(self.window, 2 * self.difference)
        lag_ranges = (
            (lag, lag + self.fill_limit)
            for lag in self.lags
            if lag > contiguous_lookback
        )
        return ((0, contiguous_lookback + self.fill_limit), *lag_ranges)

    @property
    def lag_columns(self) -> dict[str, int]:
        return {f"lag_{lag}": lag for lag in self.lags}

    @property
    def max_column(self) -> str:
        return f"roll_max_{self.window}"

    @property
    def std_column(self) -> str:
        return f"roll_std_{self.window}"

    @property
    def mean_column(self) -> str:
        return f"roll_mean_{self.window}"

    @property
    def difference_columns(self) -> tuple[str, ...]:
        return tuple(
            self.difference_template.format(order=order, steps=self.difference)
            for order in (1, 2)
        )

    @property
    def crossing_column(self) -> str:
        return self.crossing_template.format(window=self.window)

    @property
    def features(self) -> tuple[str, ...]:
        """Model input columns, in feature vector order."""
        rolling_cols = (self.max_column, self.std_column, self.mean_column)
        return (
            self.value,
            *self.lag_columns,
            *rolling_cols,
            *self.difference_columns,
            self.crossing_column,
        )

    @property
    def measures(self) -> tuple[str, ...]:
        """Label and feature columns, in feature table order."""
        return (self.value, self.label, *self.features[1:])


FLUX = FeatureSpec()
LABEL = FLUX.label
FEATURES = FLUX.features
HORIZON = FLUX.horizon * FLUX.step
