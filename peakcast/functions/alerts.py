"""Display strings for the alert board."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, format_string, lit, when


def format_forecast(raw_forecast: Column) -> Column:
    """Format a forecast in scientific notation with two decimals, e.g. ``1.23e-05``."""
    return format_string("%.2e", raw_forecast)


def risk_status(has_alert: Column) -> Column:
    """Map a sensor's alert flag to its risk status label."""
    return when(has_alert, "HIGH RISK").otherwise("Nominal")


def model_caption(version: Column, run_id: Column) -> Column:
    """Format a caption with the model version and run ID that produced a forecast."""
    return format_string(
        "Served by Model Version: v%d | Run ID: %s",
        version,
        coalesce(run_id, lit("Unknown")),
    )
