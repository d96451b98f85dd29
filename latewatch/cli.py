"""Command-line interface: `python -m latewatch <command>` or `spark-submit latewatch/__main__.py <command>`."""

import inspect
import json
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from latewatch.catalog import get_registered_jobs
from latewatch.classifiers.base import BrokenModelError, Classifier
from latewatch.features import (
    ORDER_SCHEMA,
    KeyFixes,
    MissingFeaturesError,
    Record,
    RecordError,
)
from latewatch.operators.boosting import DEFAULT_BOOSTING_PARAMS, SingleLabelError
from latewatch.plans.audit.ingest import merge_log_lines
from latewatch.plans.audit.retention import (
    RETENTION_DAYS,
    apply_retention,
    disputed_request_ids,
)
from latewatch.plans.intake.loading import load_request_files
from latewatch.plans.intake.recovery import replay_quarantine
from latewatch.plans.release.gate import gate_releases
from latewatch.plans.release.rollbacks import RevisionServer
from latewatch.plans.scoring.jobs import (
    publish_order_scores,
    run_scoring,
    get_scorer_status,
)
from latewatch.plans.service.calls import serve_calls
from latewatch.plans.training.jobs import (
    FIRST_VERSION,
    run_retraining,
    run_synthetic_training,
    run_training,
)
from latewatch.plans.training.linear_fits import fit_formula_model
from latewatch.plans.training.onboarding import onboard_record
from latewatch.plans.training.other_classifiers import fit_forest
from latewatch.session import build_session
from latewatch.sources.filesystem import Location
from latewatch.sources.model_store import (
    ModelNotFoundError,
    load_model,
    resolve_model_path,
    roll_back_model,
    resolve_serving_model,
)
from latewatch.sources.outputs import AuditStore, ScoringOutputs
from latewatch.sources.request_files import read_request_files
from latewatch.sources.tables import Tables, read_table
from latewatch.streaming.answers import start_answering
from latewatch.streaming.audit_ingest import start_audit_append, start_audit_ingest
from latewatch.streaming.daily_rollout import DailyRollout
from latewatch.streaming.monitors import (
    start_rejection_monitor,
    start_service_level_monitor,
    start_status_monitor,
)
from latewatch.streaming.risk_flips import start_risk_flip_alerts
from latewatch.streaming.rollout import decision_table, start_rollout
from latewatch.streaming.runtime import read_file_stream
from latewatch.streaming.scoring import start_scoring
from latewatch.streaming.unaudited_calls import start_unaudited_call_list

_TRAINERS = {
    "trees": DEFAULT_BOOSTING_PARAMS,
    "logistic": fit_formula_model,
    "forest": fit_forest,
}
_TABLE_SETS = {"scoring": ScoringOutputs, "audit": AuditStore}


def _load_model(spark: SparkSession, options: Namespace) -> Classifier:
    registry_df = (
        read_table(spark, "model_artifacts", options.registry)
        if options.registry
        else None
    )
    return resolve_serving_model(spark, options.model_path, registry_df)


def _load_record_schema(spark: SparkSession, options: Namespace) -> Record:
    return (
        Record.declare(json.loads(Location(spark, options.record).read_text()))
        if options.record
        else ORDER_SCHEMA
    )


def _read_requests(spark: SparkSession, options: Namespace) -> DataFrame:
    if options.format == "json":
        return read_request_files(spark, options.requests)
    return read_table(spark, "scoring_requests", options.requests)


def train(spark: SparkSession, options: Namespace) -> DataFrame:
    """Train a model on labelled orders, evaluate it on a holdout set and save it."""
    orders_df = read_table(spark, "order_history", options.orders)
    model_path = resolve_model_path(options.model_path)
    return run_training(
        orders_df,
        model_path,
        options.version,
        _TRAINERS[options.classifier],
        _load_record_schema(spark, options),
    )


def onboard(spark: SparkSession, options: Namespace) -> DataFrame:
    """Validate orders against a declared schema, train on the valid ones and score requests with that model."""
    inputs = (
        _load_record_schema(spark, options),
        read_table(spark, "order_history", options.orders),
        _read_requests(spark, options),
    )
    paths = resolve_model_path(options.model_path), options.output
    return onboard_record(
        *inputs, *paths, options.version, _TRAINERS[options.classifier]
    ).summary


def train_synthetic(spark: SparkSession, options: Namespace) -> DataFrame:
    """Train and save an initial model on synthetic orders."""
    order_ids_df = spark.range(options.rows).toDF("order_id")
    return run_synthetic_training(
        order_ids_df, resolve_model_path(options.model_path), options.version
    )


def retrain(spark: SparkSession, options: Namespace) -> DataFrame:
    """Train a challenger and publish it if it outperforms the serving model on the most recent orders."""
    orders_df = read_table(spark, "order_history", options.orders)
    return run_retraining(
        orders_df,
        resolve_model_path(options.model_path),
        options.challenger_path,
        options.new_version,
    )


def roll_back(spark: SparkSession, options: Namespace) -> None:
    """Roll back to an earlier model, identified by its saved version or name."""
    print(
        f"now serving version {roll_back_model(spark, resolve_model_path(options.model_path), options.to).version}"
    )


def serve(spark: SparkSession, options: Namespace) -> None:
    """Serve the model of a named revision: publish it, or roll back to it if it was published before."""
    tables = Tables(spark, options.data_dir)
    server = RevisionServer(
        tables.revisions, tables.registry, resolve_model_path(options.model_path)
    )
    print(f"{options.revision}: {server.serve(options.revision)}")


def gate(spark: SparkSession, options: Namespace) -> DataFrame:
    """Score all requests with each release, and pass the releases whose predictions are all valid."""
    tables = Tables(spark, options.data_dir)
    return gate_releases(tables.requests, tables.releases(), options.output).orderBy(
        "released_at"
    )


def score(spark: SparkSession, options: Namespace) -> None:
    """Score raw requests and write predictions, quarantine records and audit logs."""
    model = _load_model(spark, options)
    run_scoring(
        _read_requests(spark, options),
        model,
        options.output,
        _load_record_schema(spark, options),
    )


def answer_calls(spark: SparkSession, options: Namespace) -> None:
    """Respond to raw requests and gateway health checks, and write audit logs for both."""
    model = _load_model(spark, options)
    calls_df = read_table(spark, "gateway_calls", options.calls)
    serve_calls(
        _read_requests(spark, options),
        calls_df,
        model,
        options.output,
        _load_record_schema(spark, options),
    )


def recover(spark: SparkSession, options: Namespace) -> None:
    """Correct the keys of quarantined requests and score those that become valid."""
    corrections = KeyFixes(tuple(map(tuple, options.rename)), tuple(options.drop))
    outputs = ScoringOutputs(spark, options.output)
    record_schema = _load_record_schema(spark, options)
    print(
        f"recovered {replay_quarantine(outputs, _load_model(spark, options), corrections, record_schema)} requests"
    )


def score_stream(spark: SparkSession, options: Namespace) -> None:
    """Score requests from Parquet or JSON Lines files as they arrive in a directory."""
    model = _load_model(spark, options)
    requests_df = read_file_stream(
        spark, "scoring_requests", options.requests, options.format
    )
    stream_kwargs = {
        "record": _load_record_schema(spark, options),
        "serial_ids": not options.random_ids,
    }
    start_scoring(
        requests_df, model, options.output, options.every, **stream_kwargs
    ).awaitTermination()


def answer_stream(spark: SparkSession, options: Namespace) -> None:
    """Write a JSON response for each request as JSON Lines files arrive in a directory."""
    model = _load_model(spark, options)
    requests_df = read_file_stream(spark, "scoring_requests", options.requests, "json")
    stream_kwargs = {
        "record": _load_record_schema(spark, options),
        "serial_ids": not options.random_ids,
    }
    start_answering(
        requests_df, model, options.output, options.every, **stream_kwargs
    ).awaitTermination()


def score_orders(spark: SparkSession, options: Namespace) -> None:
    """Score a typed order table and publish the predictions by model version."""
    orders_df = read_table(spark, "order_history", options.orders)
    publish_order_scores(
        orders_df,
        _load_model(spark, options),
        options.output,
        _load_record_schema(spark, options),
    )


def status(spark: SparkSession, options: Namespace) -> DataFrame:
    """Report the model version, environment and last prediction of a scoring job."""
    return get_scorer_status(
        ScoringOutputs(spark, options.output), _load_model(spark, options)
    )


def load_requests(spark: SparkSession, options: Namespace) -> None:
    """Load JSON Lines request files into a typed table and a quarantine table."""
    load_request_files(spark, options.requests, options.output)


def merge_logs(spark: SparkSession, options: Namespace) -> None:
    """Merge the online service's raw log lines into an audit table."""
    merge_log_lines(
        read_table(spark, "log_lines", options.lines), AuditStore(spark, options.output)
    )


def archive_events(spark: SparkSession, options: Namespace) -> None:
    """Archive audit events older than the retention period, except those needed for a dispute."""
    tables = Tables(spark, options.data_dir)
    disputed_ids = disputed_request_ids(tables.disputes, tables.calls)
    print(
        f"archived the days before {apply_retention(AuditStore(spark, options.output), disputed_ids, options.days)}"
    )


def compact(spark: SparkSession, options: Namespace) -> None:
    """Compact small files in the closed daily partitions of a job's tables. Run only with no concurrent writers."""
    _TABLE_SETS[options.tables](spark, options.output).compact()


def find_events(spark: SparkSession, options: Namespace) -> DataFrame:
    """Show the stored audit events for the given request ids."""
    return (
        AuditStore(spark, options.output)
        .find(options.request_id, options.day)
        .orderBy("logged_at")
    )


def roll_out(spark: SparkSession, options: Namespace) -> DataFrame:
    """Canary a candidate model on 10 percent of the request stream, then promote or reject it."""
    serving_path = resolve_model_path(options.model_path)
    stable = load_model(spark, serving_path)
    canary = load_model(spark, options.candidate_path)
    requests_df = read_file_stream(
        spark, "scoring_requests", options.requests, options.format
    )
    timings_df = (
        read_file_stream(spark, "request_handling", options.handler_times)
        if options.handler_times
        else None
    )
    start_rollout(
        requests_df,
        timings_df,
        stable,
        canary,
        serving_path,
        options.output,
        every=options.every,
    ).awaitTermination()
    return (
        decision_table(spark, options.output)
        .read()
        .drop("counts")
        .orderBy("batch_no", ascending=False)
        .limit(1)
    )


def roll_out_daily(spark: SparkSession, options: Namespace) -> DataFrame:
    """Canary a candidate model on 10 percent of the request stream, and evaluate it daily on exact metrics."""
    serving_path = resolve_model_path(options.model_path)
    models = load_model(spark, serving_path), load_model(spark, options.candidate_path)
    paths = serving_path, options.handler_times
    rollout = DailyRollout(
        spark,
        options.output,
        *models,
        *paths,
        record=_load_record_schema(spark, options),
    )
    requests_df = read_file_stream(
        spark, "scoring_requests", options.requests, options.format
    )
    rollout.start(
        requests_df, options.every, serial_ids=not options.random_ids
    ).awaitTermination()
    if options.close_day:
        rollout.close_day()
    return rollout.decisions().orderBy("day")


_STREAMING_JOBS = {
    "audit-ingest": (start_audit_ingest, ["log_lines"]),
    "audit-events": (start_audit_append, ["audit_events"]),
    "status": (start_status_monitor, ["audit_events"]),
    "service-levels": (start_service_level_monitor, ["gateway_calls"]),
    "rejections": (start_rejection_monitor, ["scoring_requests"]),
    "risk-flips": (start_risk_flip_alerts, ["scoring_requests"]),
    "unaudited-calls": (start_unaudited_call_list, ["gateway_calls", "audit_events"]),
}


def watch(spark: SparkSession, options: Namespace) -> None:
    """Incrementally update a monitoring table from Parquet files as they arrive in the inbox directory."""
    start_query, table_names = _STREAMING_JOBS[options.subject]
    inputs = [
        read_file_stream(spark, table, f"{options.inbox}/{table}")
        for table in table_names
    ]
    if start_query is start_risk_flip_alerts:
        inputs.append(_load_model(spark, options))
    if "serial_ids" in inspect.signature(start_query).parameters:
        start_query = partial(start_query, serial_ids=not options.random_ids)
    start_query(*inputs, folder=options.output, every=options.every).awaitTermination()


def run(spark: SparkSession, options: Namespace) -> DataFrame | None:
    """Run a job from the catalog on a directory of the standard tables."""
    result_df = get_registered_jobs()[options.job](spark, options.data_dir)
    if options.sort_by:
        result_df = result_df.orderBy(options.sort_by)
    if options.save_to is None:
        return result_df
    result_df.write.parquet(options.save_to)
    return None


_OPTIONS = {
    "subject": {"choices": _STREAMING_JOBS},
    "--inbox": {
        "required": True,
        "help": "folder with a subfolder for each table that is watched",
    },
    "--orders": {"required": True, "help": "Parquet table of orders"},
    "--requests": {"required": True, "help": "table or folder of raw requests"},
    "tables": {"choices": _TABLE_SETS},
    "--calls": {"required": True, "help": "Parquet table of the gateway's calls"},
    "--record": {
        "help": "JSON file that lists each field's name, type and bounds (default: the six features)"
    },
    "--classifier": {
        "choices": _TRAINERS,
        "default": "trees",
        "help": "what to fit (default: %(default)s)",
    },
    "--rename": {
        "nargs": 2,
        "action": "append",
        "default": [],
        "metavar": ("KEY", "FIELD"),
        "help": "can be repeated",
    },
    "--drop": {
        "action": "append",
        "default": [],
        "metavar": "KEY",
        "help": "key to ignore; can be repeated",
    },
    "--request-id": {
        "action": "append",
        "required": True,
        "help": "id to look for; can be repeated",
    },
    "--day": {
        "action": "append",
        "type": date.fromisoformat,
        "help": "day to search; can be repeated (default: all)",
    },
    "--lines": {"required": True, "help": "Parquet table of raw log lines"},
    "--format": {
        "choices": ["parquet", "json"],
        "default": "parquet",
        "help": "format of the request files",
    },
    "--output": {"required": True, "help": "folder of the job's tables"},
    "--model-path": {"help": "default: $MODEL_PATH, else model/current"},
    "--registry": {
        "help": "Parquet table of models, in which the model path is looked up first"
    },
    "--version": {
        "default": FIRST_VERSION,
        "help": "version of the new model (default: %(default)s)",
    },
    "--new-version": {"required": True, "help": "version of the challenger"},
    "--challenger-path": {
        "required": True,
        "help": "folder that the challenger is saved in, whether it wins or not",
    },
    "--candidate-path": {"required": True, "help": "folder of the model to try"},
    "--rows": {
        "type": int,
        "default": 5000,
        "help": "how many orders to invent (default: %(default)s)",
    },
    "--every": {
        "help": "time between batches, such as '1 minute' (default: work off what has landed and stop)"
    },
    "--random-ids": {
        "action": "store_true",
        "help": "the rows' ids aren't serial numbers; fixed for an output folder",
    },
    "--handler-times": {
        "help": "folder in which both arms' handler times land (default: latency isn't watched)"
    },
    "--close-day": {
        "action": "store_true",
        "help": "the last day's requests are all there, so judge it too",
    },
    "--to": {"required": True, "help": "version or name of the model to serve"},
    "--revision": {"required": True, "help": "name of the revision to serve"},
    "--days": {
        "type": int,
        "default": RETENTION_DAYS,
        "help": "how many days stay whole (default: %(default)s)",
    },
    "--data-dir": {"required": True, "help": "folder of the standard tables"},
    "--sort-by": {
        "action": "append",
        "metavar": "COLUMN",
        "help": "column to sort the result by; can be repeated",
    },
    "--save-to": {
        "help": "new folder for the result as Parquet (default: show its first rows)"
    },
}

_COMMANDS = {
    train: "--orders --model-path --version --classifier --record",
    onboard: "--record --orders --requests --format --output --model-path --version --classifier",
    train_synthetic: "--rows --model-path --version",
    retrain: "--orders --model-path --challenger-path --new-version",
    roll_back: "--to --model-path",
    serve: "--revision --data-dir --model-path",
    gate: "--data-dir --output",
    score: "--requests --format --output --model-path --registry --record",
    answer_calls: "--requests --format --calls --output --model-path --registry --record",
    recover: "--rename --drop --output --model-path --registry --record",
    score_stream: "--requests --format --output --model-path --registry --every --record --random-ids",
    answer_stream: "--requests --output --model-path --registry --every --record --random-ids",
    score_orders: "--orders --output --model-path --registry --record",
    status: "--output --model-path --registry",
    load_requests: "--requests --output",
    merge_logs: "--lines --output",
    archive_events: "--data-dir --output --days",
    compact: "tables --output",
    find_events: "--request-id --day --output",
    roll_out: "--requests --format --handler-times --output --model-path --candidate-path --every",
    roll_out_daily: """--requests --format --handler-times --output --model-path --candidate-path --every
        --record --random-ids --close-day""",
    watch: "subject --inbox --output --every --model-path --registry --random-ids",
    run: "--data-dir --sort-by --save-to",
}


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="latewatch", description="Predict which purchase orders will arrive late."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the jobs of the catalog.")
    for handler, flags in _COMMANDS.items():
        name = handler.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(action=handler)
        for flag in flags.split():
            subparser.add_argument(flag, **_OPTIONS[flag])
    subparsers.choices["run"].add_argument(
        "job",
        choices=get_registered_jobs(),
        metavar="job",
        help="a name from `latewatch list`",
    )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, job in get_registered_jobs().items():
            print(f"{name:28}{inspect.getdoc(job).splitlines()[0]}")
        return 0
    try:
        result_df = options.action(spark or build_session(), options)
    except (
        ModelNotFoundError,
        BrokenModelError,
        MissingFeaturesError,
        RecordError,
        SingleLabelError,
    ) as error:
        print(f"latewatch: {error}", file=sys.stderr)
        return 1
    if result_df is not None:
        result_df.show(truncate=False, vertical=options.command != "run")
    return 0
