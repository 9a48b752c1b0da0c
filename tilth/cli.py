"""The command line: `python -m tilth COMMAND`, or `spark-submit` with `tilth/__main__.py`."""

import argparse
import inspect
import signal
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import UTC, datetime, timedelta
from functools import partial
from threading import Event

from tilth import config, schemas
from tilth.analytics.alert_store import get_latest_deliveries
from tilth.deployment import STAGES, Deployment
from tilth.plans import synthetic
from tilth.plans.catalog import all_plans
from tilth.session import build_session
from tilth.sources import generator
from tilth.sources.files import FileSource
from tilth.sources.replay import Replay, in_arrival_order
from tilth.streaming.alerter import PUBLISHED_ALERT, start_alerter
from tilth.streaming.runner import Run, run_replay, run_until
from tilth.streaming.summary import PUBLISHED_SUMMARY, SalesSummaryJob

DEFAULT_INTERVAL = "2 seconds"

_GENERATED_LOGS = {
    "telemetry": (generator.TELEMETRY_DOMAINS, "sensor_id"),
    "sales": (generator.TRANSACTION_DOMAINS, "transaction_id"),
}


def _stop_on_signal() -> Event:
    stop = Event()
    for number in (signal.SIGINT, signal.SIGTERM):
        signal.signal(number, lambda *_: stop.set())
    return stop


def _load_deployment(arguments: argparse.Namespace, continuous: bool) -> Deployment:
    settings = config.read_settings(arguments.config)
    interval = settings.get("interval", DEFAULT_INTERVAL) if continuous else None
    return config.build_deployment({**settings, "interval": interval})


def run(arguments: argparse.Namespace) -> None:
    """Run both flows, or some of their stages, until interrupted."""
    deployment = _load_deployment(arguments, continuous=True)
    deployment.run(build_session(), _stop_on_signal(), arguments.stage or STAGES)


def catch_up(arguments: argparse.Namespace) -> None:
    """Take all available input through both flows, then end."""
    _load_deployment(arguments, continuous=False).catch_up(
        build_session(), arguments.flush
    )


def tally(arguments: argparse.Namespace) -> None:
    """Count the records at every stage of both flows."""
    _load_deployment(arguments, continuous=False).tally(build_session()).show(
        truncate=False
    )


def latest(arguments: argparse.Namespace) -> None:
    """Count the stored alert documents and show the five newest."""
    store = _load_deployment(arguments, continuous=False).sensors.documents
    get_latest_deliveries(store.read(build_session())).show(truncate=False)


def alerter(arguments: argparse.Namespace) -> None:
    """Run the alerter alone, from a telemetry log to a topic of alerts."""
    readings = config.open_log(arguments.source, schemas.READING).stream(
        build_session()
    )
    topic = config.open_topic(arguments.destination, schemas.ALERT, PUBLISHED_ALERT)
    quarantine = arguments.quarantine and config.open_topic(arguments.quarantine)
    progress = Run(arguments.checkpoint, arguments.interval)
    run_until(
        _stop_on_signal(), lambda: start_alerter(readings, topic, quarantine, progress)
    )


def summary(arguments: argparse.Namespace) -> None:
    """Run the sales summary alone, from a feed of sales to a topic of running totals."""
    feed = config.open_log(arguments.source, schemas.STORED_SALE, declared=False)
    job = SalesSummaryJob(
        summary=config.open_topic(
            arguments.destination, schemas.SUMMARY, PUBLISHED_SUMMARY
        ),
        quarantine=arguments.quarantine and config.open_topic(arguments.quarantine),
        run=Run(arguments.checkpoint, None if arguments.replay else arguments.interval),
        price=arguments.price,
        late_output=arguments.late and config.open_topic(arguments.late),
    )
    spark = build_session()
    if isinstance(feed, FileSource):
        if arguments.replay:
            run_replay(
                Replay(spark, feed, in_arrival_order, arguments.checkpoint), job.start
            )
            return
        # Files come in no order of their rows, so new ones must meet in one batch.
        feed = replace(feed, whole_backlog=True)
    run_until(_stop_on_signal(), lambda: job.start(feed.stream(spark)))


def generate(arguments: argparse.Namespace) -> None:
    """Write a synthetic input log, for a trial or a load test."""
    domains, key = _GENERATED_LOGS[arguments.log]
    made = generator.generate(
        build_session(), domains, key, arguments.rows, arguments.seed
    )
    start = arguments.end - timedelta(seconds=arguments.rows / arguments.per_second)
    log = generator.with_log_columns(
        made, arguments.partitions, start, arguments.per_second
    )
    log.write.parquet(arguments.output)


def plans(_: argparse.Namespace) -> None:
    """List the ready-made plans."""
    for name, function in all_plans().items():
        print(f"{name:32}{inspect.getdoc(function).splitlines()[0]}")


def plan(arguments: argparse.Namespace) -> None:
    """Run a ready-made plan on a folder of datasets, and show or write its result."""
    function = all_plans()[arguments.name]
    for folder in ("workspace", "destination"):
        if path := getattr(arguments, folder):
            if folder not in inspect.signature(function).parameters:
                raise SystemExit(f"{arguments.name} takes no {folder}")
            function = partial(function, **{folder: path})
    result = function(build_session(), arguments.data_dir)
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show(truncate=40)


def _instant(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tilth", description="Farm alerts and sales on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(
        action: Callable[[argparse.Namespace], None],
    ) -> argparse.ArgumentParser:
        name = action.__name__.replace("_", "-")
        added = commands.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        added.set_defaults(action=action)
        return added

    def deployment_command(action: Callable) -> argparse.ArgumentParser:
        added = command(action)
        added.add_argument("config", help="the deployment's TOML file")
        return added

    def job_command(action: Callable) -> argparse.ArgumentParser:
        added = command(action)
        added.add_argument("source", help="a path, or kafka://host:port/topic")
        added.add_argument("destination", help="a path, or kafka://host:port/topic")
        added.add_argument(
            "--checkpoint", required=True, help="shared folder for the progress"
        )
        added.add_argument(
            "--quarantine", help="where faulty records go; without it they fail"
        )
        added.add_argument(
            "--interval", help="such as '2 seconds'; without it, catch up and end"
        )
        return added

    deployment_command(run).add_argument("--stage", action="append", choices=STAGES)
    deployment_command(catch_up).add_argument(
        "--flush", action="store_true", help="also publish the sales that are held back"
    )
    deployment_command(tally)
    deployment_command(latest)
    job_command(alerter)
    summary_options = job_command(summary)
    summary_options.add_argument(
        "--price", default="price", help="the field with the unit price"
    )
    summary_options.add_argument(
        "--late", help="where late sales go; without it they are dropped"
    )
    summary_options.add_argument(
        "--replay",
        action="store_true",
        help="take a finished log in bounded slices, then end",
    )

    generate_options = command(generate)
    generate_options.add_argument("log", choices=_GENERATED_LOGS)
    generate_options.add_argument("output")
    generate_options.add_argument("--rows", type=int, required=True)
    generate_options.add_argument("--seed", type=int, default=synthetic.SEED)
    generate_options.add_argument("--partitions", type=int, default=4)
    generate_options.add_argument("--end", type=_instant, default=datetime.now(UTC))
    generate_options.add_argument("--per-second", type=float, default=2)

    command(plans)
    plan_options = command(plan)
    plan_options.add_argument("name", choices=all_plans(), metavar="NAME")
    plan_options.add_argument("data_dir")
    plan_options.add_argument("--output", help="write the result here as Parquet")
    plan_options.add_argument(
        "--workspace", help="where a streaming plan keeps its progress"
    )
    plan_options.add_argument(
        "--destination", help="where a batch plan writes its own outputs"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    arguments = _build_parser().parse_args(argv)
    arguments.action(arguments)
