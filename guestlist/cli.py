"""Ingest RSVP messages, maintain the tables built from them, and run reports."""

import argparse
import inspect
import warnings
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from guestlist.functions.times import BATCH_INTERVAL_MS
from guestlist.functions.words import STOP_WORDS
from guestlist.jobs import archive_upkeep, hot_topics, serving, star_schema
from guestlist.jobs.directory import GroupDirectory
from guestlist.operators.archive_quality import number_lines
from guestlist.operators.locations import DEFAULT_COUNTRY
from guestlist.plans.catalog import all_queries
from guestlist.session import build_session
from guestlist.sources import text_archive, topic
from guestlist.storage import files
from guestlist.storage.workspace import DEFAULT_DATABASE, Workspace
from guestlist.streaming.cancellations import QuickCancellations
from guestlist.streaming.consumer import DEFAULT_GROUP, Consumer
from guestlist.streaming.headcount import EventHeadcounts
from guestlist.streaming.health import LagMonitor
from guestlist.streaming.hot_topic import LiveHotTopic
from guestlist.streaming.ingest import IngestJob
from guestlist.streaming.job import ALLOWED_LATENESS_MS, DeliveryJob
from guestlist.streaming.live_map import LocationSurges, SlidingSpread
from guestlist.streaming.newcomers import GroupNewcomers
from guestlist.streaming.redelivery import RedeliveryFilter
from guestlist.streaming.sessions import MemberSessions

Options = argparse.Namespace

_STREAM_JOBS: dict[str, Callable[[Workspace, Options], DeliveryJob]] = {
    "cancellations": lambda workspace, _: QuickCancellations(workspace),
    "directory": lambda workspace, options: GroupDirectory(
        workspace, _read_optional_parquet(workspace, options.records)
    ),
    "headcounts": lambda workspace, options: EventHeadcounts(
        workspace, _read_optional_parquet(workspace, options.store)
    ),
    "health": lambda workspace, _: LagMonitor(workspace),
    "hot-topic": lambda workspace, options: LiveHotTopic(
        workspace, settle_ms=options.settle_ms
    ),
    "newcomers": lambda workspace, options: GroupNewcomers(
        workspace, _read_optional_parquet(workspace, options.records)
    ),
    "redeliveries": lambda workspace, _: RedeliveryFilter(workspace),
    "sessions": lambda workspace, options: MemberSessions(
        workspace, settle_ms=options.settle_ms
    ),
    "sliding-spread": lambda workspace, options: SlidingSpread(
        workspace, options.country
    ),
    "surges": lambda workspace, options: LocationSurges(
        workspace, options.country, options.settle_ms
    ),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    options = _build_parser().parse_args(argv)
    options.run(options)


def _run_ingest(options: Options) -> None:
    """Ingest the topic into the keyed table, the location counts, the text archive and the quarantine."""
    workspace = _workspace(options)
    store = _read_optional_parquet(workspace, options.store)
    _consume_stream(
        IngestJob(
            workspace, store, options.archive_root, options.country, options.interval_ms
        ),
        options,
    )


def _run_stream(options: Options) -> None:
    """Run one of the stateful streaming jobs."""
    _consume_stream(_STREAM_JOBS[options.job](_workspace(options), options), options)


def _run_hot_topic(options: Options) -> None:
    """Rebuild the daily hot topics table from the text archive."""
    workspace = _workspace(options)
    hot_topics.refresh_from_text(
        workspace,
        _resolve_archive_root(workspace, options),
        options.table,
        options.stop_words,
    )


def _refresh(options: Options) -> None:
    """Incrementally update the daily hot topics from archive files added since the last refresh."""
    workspace = _workspace(options)
    refresh_job = hot_topics.IncrementalRefresh(
        workspace,
        _read_optional_parquet(workspace, options.records),
        options.stop_words,
    )
    refresh_job.take(_resolve_archive_root(workspace, options))


def _run_backfill(options: Options) -> None:
    """Archive stored messages, rebuild the daily hot topics from them and register the hot topics view."""
    workspace = _workspace(options)
    hot_topics.backfill(workspace, topic.read_messages(workspace.spark, options.files))
    serving.register_hot_topics(workspace)


def _serve(options: Options) -> None:
    """Publish the views that dashboards read."""
    workspace = _workspace(options)
    serving.publish(workspace)
    if workspace.spark.conf.get("spark.sql.catalogImplementation") == "in-memory":
        advice = "use a persistent one, or let readers call guestlist.jobs.serving.open_published"
        warnings.warn(
            f"the catalog is in memory and ends with this command: {advice}",
            stacklevel=1,
        )


def _run_split(options: Options) -> None:
    """Split a Parquet archive of flat records into a fact table and four dimension tables."""
    workspace = _workspace(options)
    star_schema.build_star_schema(
        workspace, workspace.spark.read.parquet(options.records)
    )


def _run_maintenance(options: Options) -> None:
    """Audit, repair, deduplicate, restore or compact the text archive without modifying the original."""
    workspace = _workspace(options)
    lines = number_lines(
        text_archive.read_lines(
            workspace.spark, _resolve_archive_root(workspace, options)
        )
    )
    records = _read_optional_parquet(workspace, options.records)
    if options.task == "audit":
        archive_upkeep.audit(workspace, lines)
    elif options.task == "repair":
        archive_upkeep.repair_lines(workspace, lines)
        archive_upkeep.realign_lines(workspace, lines, records)
    elif options.task == "deduplicate":
        archive_upkeep.deduplicate_archive(
            workspace,
            lines,
            _resolve_output_root(workspace, options, "deduplicated_archive"),
        )
    elif options.task == "restore":
        archive_upkeep.restore(
            workspace,
            lines,
            _resolve_output_root(workspace, options, "restored_archive"),
            records,
        )
    else:
        archive_upkeep.compact(workspace, lines, records)


def _run_query(options: Options) -> None:
    """Run a built-in query against a data directory."""
    result = all_queries()[options.name](_get_or_create_session(), options.data_dir)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=60)


def _list_queries(_: Options) -> None:
    """List the built-in queries."""
    for name, query in all_queries().items():
        print(f"{name}: {inspect.getdoc(query)}")


def _get_or_create_session() -> SparkSession:
    return SparkSession.getActiveSession() or build_session()


def _workspace(options: Options) -> Workspace:
    return Workspace.open(_get_or_create_session(), options.workspace, options.database)


def _read_optional_parquet(workspace: Workspace, path: str | None) -> DataFrame | None:
    return workspace.spark.read.parquet(path) if path else None


def _resolve_archive_root(workspace: Workspace, options: Options) -> str:
    return options.archive_root or workspace.path(text_archive.DEFAULT_FOLDER)


def _resolve_output_root(
    workspace: Workspace, options: Options, default_name: str
) -> str:
    roots = _resolve_archive_root(
        workspace, options
    ), options.new_root or workspace.path(default_name)
    source_root, output_root = (
        files.qualify_path(workspace.spark, root) + "/" for root in roots
    )
    if source_root.startswith(output_root) or output_root.startswith(source_root):
        raise ValueError("the new archive must lie apart from the old one")
    return roots[1]


def _consume_stream(job: DeliveryJob, options: Options) -> None:
    spark = job.workspace.spark
    if options.files:
        messages = topic.stream_file_messages(spark, options.files, options.per_trigger)
    elif options.record_files:
        messages = topic.stream_file_records(
            spark, options.record_files, options.per_trigger
        )
    else:
        consumer_config = dict(
            setting.split("=", 1) for setting in options.consumer_option
        )
        source_options = topic.kafka_options(
            options.brokers,
            options.topic,
            options.per_trigger,
            options.group,
            consumer_config,
        )
        messages = topic.stream_kafka_records(spark, source_options)
    consumer = job if options.files else Consumer(job, options.group or DEFAULT_GROUP)
    if options.once:
        consumer.catch_up(messages)
    else:
        consumer.start(messages).awaitTermination()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="guestlist", description=__doc__, fromfile_prefix_chars="@"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable[[Options], None], *option_groups: Callable
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for add_options in option_groups:
            add_options(subparser)
        return subparser

    ingest = add_command(
        "ingest",
        _run_ingest,
        _add_workspace_options,
        _add_stream_options,
        _add_archive_option,
    )
    ingest.add_argument(
        "--interval-ms", type=int, default=BATCH_INTERVAL_MS, help="length of a batch"
    )
    stream = add_command(
        "stream",
        _run_stream,
        _add_workspace_options,
        _add_stream_options,
        _add_records_option,
    )
    stream.add_argument("job", choices=_STREAM_JOBS)
    stream.add_argument(
        "--settle-ms",
        type=int,
        default=ALLOWED_LATENESS_MS,
        help="wait before a finished period is written",
    )
    add_command(
        "refresh",
        _refresh,
        _add_workspace_options,
        _add_archive_option,
        _add_records_option,
        _add_stop_words_option,
    )
    hot_topic = add_command(
        "hot-topic",
        _run_hot_topic,
        _add_workspace_options,
        _add_archive_option,
        _add_stop_words_option,
    )
    hot_topic.add_argument(
        "--table", default=hot_topics.HOT_TOPIC_TABLE, help="the table to replace"
    )
    backfill = add_command("backfill", _run_backfill, _add_workspace_options)
    backfill.add_argument(
        "--files", required=True, help="Parquet file or folder of messages"
    )
    add_command("serve", _serve, _add_workspace_options)
    upkeep = add_command(
        "upkeep",
        _run_maintenance,
        _add_workspace_options,
        _add_archive_option,
        _add_records_option,
    )
    upkeep.add_argument(
        "task", choices=["audit", "repair", "deduplicate", "restore", "compact"]
    )
    upkeep.add_argument(
        "--new-root", help="where the deduplicated or restored archive goes"
    )
    split = add_command("split", _run_split, _add_workspace_options)
    split.add_argument(
        "--records", required=True, help="Parquet archive of flat records"
    )
    query = add_command("query", _run_query)
    query.add_argument(
        "name", choices=all_queries(), metavar="name", help="see the command list"
    )
    query.add_argument("--data-dir", required=True, help="folder of the input tables")
    query.add_argument(
        "--output",
        help="new folder for the result; without it the first rows are shown",
    )
    add_command("list", _list_queries)
    return parser


def _add_workspace_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--workspace", required=True, help="folder for tables and checkpoints"
    )
    parser.add_argument(
        "--database", default=DEFAULT_DATABASE, help="database for tables and views"
    )


def _add_stream_options(parser: argparse.ArgumentParser) -> None:
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--brokers", help="Kafka bootstrap servers")
    source_group.add_argument(
        "--files",
        help="Parquet file or folder of messages that stands in for the topic",
    )
    source_group.add_argument(
        "--record-files",
        help="the same with topic_partition and topic_offset in place of seq",
    )
    parser.add_argument("--topic", default="rsvps", help="Kafka topic")
    parser.add_argument("--group", help="consumer group; give each running job its own")
    parser.add_argument(
        "--consumer-option",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="Kafka setting",
    )
    parser.add_argument(
        "--per-trigger",
        type=int,
        help="most Kafka messages, or files, in a micro-batch",
    )
    parser.add_argument(
        "--once", action="store_true", help="stop after the messages that are there now"
    )
    parser.add_argument(
        "--store", help="Parquet export of the keyed store that new tables start from"
    )
    parser.add_argument(
        "--country",
        default=DEFAULT_COUNTRY,
        help="the country whose groups the map shows",
    )


def _add_archive_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--archive-root",
        help="root of the text archive, if it is outside the workspace",
    )


def _add_records_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--records", help="Parquet archive of older flat records")


def _add_stop_words_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--stop-words", nargs="*", default=STOP_WORDS, help="words that are no keywords"
    )
