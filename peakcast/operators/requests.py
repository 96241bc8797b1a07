"""Validation and unit conversion for scoring requests that supply their own features in raw units."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_compact, col, rint, size, when

from peakcast.functions.strict_json import (
    parse_finite_number,
    evaluate_once,
    parse_object,
)
from peakcast.functions.values import to_scaled
from peakcast.spec import FLUX, FeatureSpec


def validate_requests(requests_df: DataFrame, spec: FeatureSpec = FLUX) -> DataFrame:
    """Parse the JSON ``body`` into feature columns in model units, and add ``bad_fields`` and ``is_valid``.

    Each feature must be a finite number, quoted or unquoted, and the crossing count must be a whole number. Invalid
    fields are set to null and listed in ``bad_fields``. All are invalid if the body is not a single JSON object.
    Unknown fields are ignored.
    """

    def to_model_units(name: str) -> Column:
        value = col(name)
        return (
            when(value == rint(value), value)
            if name == spec.crossing_column
            else to_scaled(value)
        )

    body_schema = ", ".join(f"{name} string" for name in spec.features)
    invalid_fields = array_compact(
        array(*(when(col(name).isNull(), name) for name in spec.features))
    )
    return (
        requests_df.withColumn(
            "_fields", evaluate_once(parse_object(col("body"), body_schema))
        )
        .withColumns(
            {name: parse_finite_number(col("_fields")[name]) for name in spec.features}
        )
        .withColumns({name: to_model_units(name) for name in spec.features})
        .withColumn("bad_fields", invalid_fields)
        .withColumn("is_valid", size("bad_fields") == 0)
        .drop("_fields")
    )
