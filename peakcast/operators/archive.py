"""Discover archive files and convert archive records to readings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    get,
    lit,
    regexp_extract_all,
    when,
)

from peakcast.functions.values import finite_or_null, flag_bits, has_any_bit, to_scaled

# Archive file name: satellite number, start date, end date and processing version.
ARCHIVE_FILE_PATTERN = r"sci_xrsf-l2-avg1m_g[0-9]+_s[0-9]{8}_e[0-9]{8}_v[0-9-]+\.nc"

# For each quality flag, the bitmask that marks a measurement as invalid.
INVALID_BITS = {"xrsb_flag": 1 | 2, "electron_correction_flag": 1 | 16}
FLAGS = tuple(INVALID_BITS)


def discover_files(
    listings: DataFrame, pattern: str = ARCHIVE_FILE_PATTERN
) -> DataFrame:
    """Add ``file_names`` (all pattern matches in ``html``) and the ``download_url`` of the first match, if any."""
    file_names = regexp_extract_all(coalesce("html", lit("")), lit(pattern), 0)
    url = concat("base_url", get("file_names", 0))
    return listings.withColumn("file_names", file_names).withColumn("download_url", url)


def with_integer_flags(archive: DataFrame) -> DataFrame:
    """Cast the quality flags, which the archive stores as floats, to integers."""
    return archive.withColumns({flag: flag_bits(col(flag)) for flag in FLAGS})


def cast_records(archive: DataFrame) -> DataFrame:
    """Cast flags to integers and raw flux to a finite double or null, without scaling or masking."""
    return with_integer_flags(archive).withColumn(
        "xrsb_flux", finite_or_null(col("xrsb_flux").cast("double"))
    )


def mask_flagged(archive: DataFrame) -> DataFrame:
    """Convert records to readings by scaling flux and nulling values that are non-finite or flagged as invalid.

    No rows are dropped, because invalid rows still count toward the series' time range. Null flags do not mask flux.
    """
    bad_measurement, bad_correction = (_has_invalid_bits(flag) for flag in FLAGS)
    flux = when(bad_measurement | bad_correction, None).otherwise(
        finite_or_null(to_scaled(col("xrsb_flux")))
    )
    return with_integer_flags(archive).withColumn("xrsb_flux", flux).drop(*FLAGS)


def select_by_flags(
    archive: DataFrame, selections: dict[str, Column] | None = None
) -> DataFrame:
    """Return one row per record and matching named ``selection``, in a single scan.

    Conditions are evaluated on integer flags. The defaults cover the cases worth inspecting before a backfill.
    """
    selections = selections or {
        "clear_or_bit_4": ~_has_invalid_bits("xrsb_flag")
        | has_any_bit(col("xrsb_flag"), 4),
        "bad_measurement": _has_invalid_bits("xrsb_flag"),
        "bad_correction": _has_invalid_bits("electron_correction_flag"),
    }
    matches = array(*(when(condition, name) for name, condition in selections.items()))
    selected = with_integer_flags(archive).select(
        explode(matches).alias("selection"), "*"
    )
    return selected.filter(col("selection").isNotNull())


def _has_invalid_bits(flag: str) -> Column:
    return has_any_bit(col(flag), INVALID_BITS[flag])
