"""Peak forecasts and threshold alerts for fleets of sensor time series, on Apache Spark."""

from peakcast.spec import FLUX, FeatureSpec

__all__ = ["FLUX", "FeatureSpec"]
