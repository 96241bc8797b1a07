"""Command-line interface with one subcommand per job. Option names match the job's parameter names."""

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import SparkSession

from peakcast.models.params import MAX_ROUNDS, SEED, TRIALS, Budget
from peakcast.plans import (
    adoption,
    backfill,
    forecasting,
    incremental,
    maintenance,
    retraining,
    training,
)
from peakcast.plans.ingest import unpack_payloads
from peakcast.session import build_session
from peakcast.sources.raw import DOWNLOADS, FORMATS, PAYLOAD_TABLE
from peakcast.streaming import features, forecasts, ingest, monitors
from peakcast.streaming.inbox import StreamSource

_LOCATIONS = {
    "archive": "export of the archive",
    "feed": "feed records",
    "payloads": "Parquet table of raw feed downloads",
    "requests": "forecast requests",
    "offline": "offline feature table",
    "online": "online snapshot",
    "registry": "model registry",
    "alerts": "alert board",
    "output": "folder for the job's results",
    "inbox": "folder into which the stream's files arrive",
    "checkpoint": "shared folder in which the stream saves its progress",
}
_OPTIONS = {
    "archive": {
        "help": "look back at this Parquet export of the archive instead of stored flux"
    },
    "archive_format": {"choices": FORMATS, "help": "default: parquet"},
    "feed_format": {
        "choices": (*FORMATS, DOWNLOADS),
        "help": "default: json, one record per line",
    },
    "request_format": {"choices": FORMATS, "help": "default: parquet"},
    "file_format": {
        "choices": (*FORMATS, DOWNLOADS, PAYLOAD_TABLE),
        "help": "default: parquet",
    },
    "earlier_feed": {
        "help": "Parquet feed records that a new stream takes in before its inbox"
    },
    "state_buckets": {
        "type": int,
        "help": f"parts of a feed stream's state; default: {StreamSource.state_buckets}",
    },
    "stores": {
        "type": json.loads,
        "required": True,
        "help": "JSON object with the sensor of each store's location",
    },
    "quarantine": {
        "help": "where to log rejected records; default: <offline>_quarantine"
    },
    "run_id": {
        "help": "name of the run, of letters, digits and underscores; default: a new one"
    },
    "since": {
        "type": datetime.fromisoformat,
        "help": "leave the months before this date alone",
    },
    "cycles": {"type": int, "help": "number of retrainings; default: 3"},
    "trials": {
        "type": int,
        "default": TRIALS,
        "help": f"parameter sets to search; default: {TRIALS}",
    },
    "max_rounds": {
        "type": int,
        "default": MAX_ROUNDS,
        "help": f"most trees per fit; default: {MAX_ROUNDS}",
    },
    "seed": {"type": int, "default": SEED, "help": f"default: {SEED}"},
    "interval": {
        "help": "time between batches, such as '1 minute'; default: stop when caught up"
    },
}
_SEARCH_OPTIONS = "trials max_rounds seed"
_INBOX_OPTIONS = "file_format interval state_buckets"

# Subcommand -> (job function, required locations, accepted options).
JOBS = {
    "backfill": (backfill.backfill, "archive offline", "archive_format"),
    "merge-backfill": (backfill.merge_backfill, "archive offline", "archive_format"),
    "unpack": (unpack_payloads, "payloads output", "run_id"),
    "update": (
        incremental.update_stores,
        "feed offline online",
        "feed_format quarantine archive run_id",
    ),
    "adopt": (adoption.migrate_stores, "feed offline online", "stores feed_format"),
    "compact": (maintenance.compact_store, "offline", "since"),
    "rebuild-snapshot": (maintenance.rebuild_snapshot, "offline online", ""),
    "setup": (
        training.initial_setup,
        "archive offline registry",
        f"archive_format {_SEARCH_OPTIONS}",
    ),
    "train": (
        training.train_and_promote,
        "offline registry",
        f"run_id {_SEARCH_OPTIONS}",
    ),
    "promote": (training.promote_challenger, "offline registry", ""),
    "replay-retraining": (
        retraining.replay_retraining,
        "offline output",
        f"cycles {_SEARCH_OPTIONS}",
    ),
    "forecast": (forecasting.score_latest, "online registry", ""),
    "answer": (
        forecasting.score_requests,
        "requests registry output",
        "request_format run_id",
    ),
    "alert": (
        forecasting.feed_to_alerts,
        "feed offline online registry alerts",
        "feed_format run_id",
    ),
}
STREAMS = {
    "stream-features": (features.stream_features, "offline"),
    "stream-latest": (features.stream_latest, "online"),
    "stream-live": (
        features.stream_live,
        "offline online registry output",
        "earlier_feed",
    ),
    "stream-alerts": (forecasts.stream_alerts, "registry output"),
    "stream-requests": (forecasts.stream_requests, "registry output"),
    "stream-late": (monitors.stream_late_readings, "output"),
    "stream-gaps": (monitors.stream_gaps, "output"),
    "stream-payloads": (ingest.stream_payloads, "output"),
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="peakcast", description="Peak forecasts and alerts for sensor time series."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_subcommand(name: str, job: Callable, locations: str, options: str) -> None:
        summary = job.__doc__.partition("\n")[0].replace("``", "")
        subparser = subparsers.add_parser(
            name, help=summary, description=summary, argument_default=argparse.SUPPRESS
        )
        for location in locations.split():
            subparser.add_argument(
                f"--{location}",
                required=True,
                metavar="PATH",
                help=_LOCATIONS[location],
            )
        for option in options.split():
            subparser.add_argument(f"--{option.replace('_', '-')}", **_OPTIONS[option])

    for name, (job, locations, options) in JOBS.items():
        add_subcommand(name, job, locations, options)
    for name, (job, locations, *options) in STREAMS.items():
        add_subcommand(
            name,
            job,
            f"inbox checkpoint {locations}",
            " ".join([_INBOX_OPTIONS, *options]),
        )
    return parser


def run(spark: SparkSession, command: str, **kwargs: object) -> None:
    """Run a subcommand to completion. Batch jobs print the first rows of their result."""
    if command in STREAMS:
        options = {
            name: kwargs.pop(name) for name in _INBOX_OPTIONS.split() if name in kwargs
        }
        source = StreamSource(kwargs.pop("inbox"), kwargs.pop("checkpoint"), **options)
        STREAMS[command][0](spark, source, **kwargs).awaitTermination()
        return
    if "trials" in kwargs:
        budget = Budget(max_rounds=kwargs.pop("max_rounds"), seed=kwargs.pop("seed"))
        kwargs["settings"] = training.TrainingSettings(
            trials=kwargs.pop("trials"), budget=budget
        )
    JOBS[command][0](spark, **kwargs).show(truncate=False)


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("peakcast").setLevel(logging.INFO)
    try:
        run(build_session(f"peakcast {args.command}"), **vars(args))
    except FileNotFoundError as error:
        raise SystemExit(f"peakcast: {error}") from error
