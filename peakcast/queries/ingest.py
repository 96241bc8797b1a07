"""Raw data ingestion queries: archive listings and exports, feed payloads and feed records."""

from pyspark.sql import DataFrame, SparkSession

from peakcast.operators import archive, feed
from peakcast.plans.ingest import unpack_payloads
from peakcast.queries.sandbox import Sandbox
from peakcast.session import ensure_min_partitions
from peakcast.sources import raw
from peakcast.sources.tables import read_table


def discover_archive_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archive file names in each directory listing and the URL of the first, which a backfill downloads."""
    files = archive.discover_files(read_table(spark, data_dir, "listing_pages"))
    return files.select("listing_id", "sensor_id", "file_names", "download_url")


def read_archive_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the archive as CSV and read it back into typed columns: NaN becomes null and flags become integers."""
    sandbox = Sandbox(spark, data_dir, "archive-export")
    raw.export(
        ensure_min_partitions(sandbox.table("flux_archive")),
        sandbox.path("export"),
        "csv",
    )
    return archive.cast_records(raw.read_archive(spark, sandbox.path("export"), "csv"))


def mask_flagged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return archive records with scaled flux, set to null where the quality flags mark the measurement invalid."""
    return archive.mask_flagged(read_table(spark, data_dir, "flux_archive"))


def filter_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select archive records by quality flag bits for inspection: clear, bad measurement and bad correction."""
    return archive.select_by_flags(read_table(spark, data_dir, "flux_archive")).drop(
        "xrsb_flux"
    )


def parse_feed_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse feed payloads that match the schema into typed records. Invalid payloads are quarantined in full."""
    sandbox = Sandbox(spark, data_dir, "payloads")
    return unpack_payloads(spark, sandbox.source("feed_payloads"), sandbox.root)


def feed_payload_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each feed payload is valid for an incremental run and, if not, the first failed check."""
    return feed.audit_payloads(
        ensure_min_partitions(read_table(spark, data_dir, "feed_payloads"))
    ).drop("fetched_at")


def select_feed_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the forecast channel's feed records with parsed timestamps and scaled flux."""
    readings = feed.channel_readings(read_table(spark, data_dir, "flux_feed"))
    return readings.select("feed_record_id", "sensor_id", "time", "xrsb_flux")


def feed_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route feed records to accepted and rejected directories, and return the rejected ones with their error flags."""
    sandbox = Sandbox(spark, data_dir, "feed-quarantine")
    rejected = raw.route_feed(sandbox.table("flux_feed"), sandbox.path("records"))
    return rejected.select(
        "feed_record_id",
        "sensor_id",
        "pull_id",
        "time_tag",
        "energy",
        "bad_energy",
        "bad_time",
    )
