"""Command-line interface: ``python -m cardsieve <job> <locations>``.

Each job's arguments and help text are generated from its function signature and docstring.
"""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cardsieve.errors import JobError
from cardsieve.jobs import (
    archive,
    card_models,
    end_to_end,
    ingest,
    ledger,
    payment_models,
    reports,
)
from cardsieve.models.card_models import load_thresholds
from cardsieve.plans.registry import named_queries
from cardsieve.session import build_session
from cardsieve.sinks.tables import create_table
from cardsieve.sources.tables import LineSource
from cardsieve.streaming import (
    log_lines,
    merging,
    monitors,
    replay,
    resends,
    routing,
    scoring,
)
from cardsieve.streaming.running import StreamConfig

STREAM_FAILED, BAD_INPUT = 1, 2


def run_query(
    spark: SparkSession, name: str, folder: str, output: str | None = None
) -> DataFrame:
    """Run a named query on a directory of tables, optionally writing the result to ``output``."""
    queries = named_queries()
    if name not in queries:
        raise JobError(
            f"No query is named {name!r}. There are: {', '.join(sorted(queries))}"
        )
    result_df = queries[name](spark, folder)
    return create_table(result_df, output) if output else result_df


JOBS: dict[str, Callable] = {
    "run-all": end_to_end.run,
    "run-payments": end_to_end.run_payments,
    "ingest": ingest.ingest_cards,
    "audit": ingest.audit_cards,
    "ingest-logs": ingest.ingest_logs,
    "append-payments": ingest.append_payments,
    "quarantine-payments": ingest.quarantine_payments,
    "ledger-features": ledger.build_features,
    "train": card_models.train,
    "evaluate": card_models.evaluate,
    "backfill": card_models.backfill,
    "measure-latency": card_models.measure_latency,
    "fit-encoding": card_models.fit_encoding,
    "stage-vectors": card_models.stage_vectors,
    "train-linear": card_models.train_linear,
    "train-boosted": card_models.train_boosted,
    "train-payment-forest": payment_models.train_forest,
    "train-payment-boosted": payment_models.train_boosted,
    "train-flat-boosted": payment_models.train_boosted_on_cards,
    "score-table": payment_models.score_foreign_table,
    "compare-scores": reports.compare_stored_scores,
    "show-comparison": reports.read_comparison,
    "archive-scores": archive.archive_scores,
    "refresh-dashboard": reports.refresh_dashboard,
    "replay-cards": replay.replay_cards,
    "replay-payments": replay.replay_payments,
    "land-cards": routing.land_cards,
    "flag-payments": routing.flag_payments,
    "republish-payments": routing.republish_payments,
    "follow-fraud-lines": routing.follow_fraud_lines,
    "follow-logs": log_lines.follow_logs,
    "score-cards": scoring.score_cards,
    "score-payments": scoring.score_payments,
    "pass-once": resends.pass_once,
    "pass-once-within": resends.pass_once_within,
    "merge-cards": merging.merge_cards,
    "upsert-scores": merging.upsert_scores,
    "count-traffic": monitors.count_traffic,
    "tally-agreement": monitors.tally_agreement,
    "track-send-rate": monitors.track_send_rate,
    "track-daily-quality": monitors.track_daily_quality,
    "watch-unseen-values": monitors.watch_unseen_values,
    "query": run_query,
}


def line_source(text: str) -> LineSource:
    """Parse a path to a table of lines, or named text files such as ``train=a.csv,test=b.csv``."""
    parts = [part.partition("=") for part in text.split(",")]
    if all(separator and name.isidentifier() for name, separator, _ in parts):
        return {name: path for name, _, path in parts}
    return text


def _add_argument(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    option = "--" + parameter.name.replace("_", "-")
    if parameter.annotation == LineSource:
        parser.add_argument(parameter.name, type=line_source, help=line_source.__doc__)
    elif parameter.default is parameter.empty:
        parser.add_argument(parameter.name)
    elif parameter.annotation == str | None:
        parser.add_argument(option)
    elif parameter.annotation in (int, int | None):
        parser.add_argument(option, type=int)
    elif parameter.annotation is float:
        parser.add_argument(option, type=float)
    elif parameter.annotation is bool:
        parser.add_argument(option, action=argparse.BooleanOptionalAction)
    elif parameter.annotation is timedelta:
        parser.add_argument(
            option, type=lambda h: timedelta(hours=float(h)), metavar="HOURS"
        )
    elif parameter.name == "thresholds":
        parser.add_argument(
            option, metavar="MODEL_FOLDER", help="use these models' thresholds"
        )
    elif parameter.annotation is StreamConfig:
        default_drain = parameter.default.drain
        parser.add_argument(
            "--drain",
            action=argparse.BooleanOptionalAction,
            default=default_drain,
            help=f"stop once the present input is done (default: {default_drain})",
        )
        parser.add_argument("--seconds", type=float, help="time between batches")
        parser.add_argument(
            "--files-per-batch", type=int, help="bound on a batch's input"
        )
        parser.add_argument("--checkpoint", help="default: inside the output")


def _build_parser(
    program: str, description: str, jobs: Mapping[str, Callable]
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(program, description=description)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_argument(subparser, parameter)
    return parser


def run_job(
    program: str,
    description: str,
    jobs: Mapping[str, Callable],
    argv: Sequence[str] | None,
) -> int:
    """Run the selected job and return its exit code, waiting for streaming jobs to terminate."""
    job_args = vars(_build_parser(program, description, jobs).parse_args(argv))
    name = job_args.pop("job")
    if "drain" in job_args:
        stream_options = {
            key: job_args.pop(key) for key in StreamConfig.__dataclass_fields__
        }
        job_args["schedule"] = StreamConfig(**stream_options)
    job_args = {key: value for key, value in job_args.items() if value is not None}

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("cardsieve").setLevel(logging.INFO)
    spark = build_session(f"{program} {name}")
    try:
        if "thresholds" in job_args:
            job_args["thresholds"] = load_thresholds(spark, job_args["thresholds"])
        result = jobs[name](spark, **job_args)
        if isinstance(result, StreamingQuery):
            result.awaitTermination()
        elif isinstance(result, DataFrame):
            result.show(truncate=60)
    except JobError as error:
        print(f"{program} {name}: {error}", file=sys.stderr)
        return BAD_INPUT
    except StreamingQueryException as error:
        print(f"{program} {name}: the stream failed: {error}", file=sys.stderr)
        return STREAM_FAILED
    return 0


def main(argv: Sequence[str] | None = None) -> int:
    """Run a fraud analytics job and return its exit code."""
    return run_job("cardsieve", "Fraud analytics jobs on Spark.", JOBS, argv)
