"""Run the queries and jobs from the command line."""

import argparse
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tickertalk.functions.entities import KEYWORDS, TICKERS, Tracked
from tickertalk.jobs import raw_table
from tickertalk.jobs.application import Application
from tickertalk.jobs.dashboard import Dashboard
from tickertalk.jobs.ingest import CaptureBackfill
from tickertalk.jobs.metrics import PolledMetrics, UpsertedMetrics
from tickertalk.jobs.models import DailySketches, SentimentModel
from tickertalk.jobs.restatement import Restatement
from tickertalk.operators.posts import DEFAULT_COMMUNITY, with_post_hour
from tickertalk.operators.terms import english_stop_words
from tickertalk.plans import catalog
from tickertalk.session import build_session
from tickertalk.sources import tables
from tickertalk.streaming import dashboard, feed, live, mentions, metrics, wire


def application(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run the end-to-end pipeline: feed, JSON lines, raw table, metrics and KPIs."""
    job = Application(spark, args.output, args.community, _build_tracked_terms(args))
    return job.run(tables.SUBMISSIONS.read(spark, args.input))


def backfill(spark: SparkSession, args: Namespace) -> DataFrame:
    """Backfill posts from captured chunks."""
    return CaptureBackfill(spark, args.output).run(
        tables.WIRE_CHUNKS.read(spark, args.input)
    )


def merge(spark: SparkSession, args: Namespace) -> DataFrame:
    """Insert new posts from a feed into the target raw table."""
    target = raw_table.RawMerge(spark, args.output)
    if args.seed:
        target.seed(tables.RAW_POSTS.read(spark, args.seed))
    return target.merge(tables.SUBMISSIONS.read(spark, args.input))


def dedup(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write a deduplicated copy of a raw table."""
    return raw_table.deduplicate_raw_table(spark, args.input, args.output)


def compact(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write a compacted copy of a raw table with a small number of files per day."""
    return raw_table.compact(spark, args.input, args.output)


def upgrade(spark: SparkSession, args: Namespace) -> DataFrame:
    """Copy a mixed-schema raw table, migrating it to the current schema with UTC dates."""
    return raw_table.upgrade(spark, args.input, args.output)


def poll(spark: SparkSession, args: Namespace) -> DataFrame:
    """Append a metrics row for each new arrival batch in a raw table."""
    return PolledMetrics(spark, args.output, _build_tracked_terms(args)).poll(
        args.input, args.replay_from
    )


def poll_plain(spark: SparkSession, args: Namespace) -> DataFrame:
    """Append one metrics row for the new posts in a raw table that has no IDs or batch numbers."""
    return PolledMetrics(spark, args.output, _build_tracked_terms(args)).poll_plain(
        args.input
    )


def restate(spark: SparkSession, args: Namespace) -> DataFrame:
    """Restate a raw table's daily metrics after merging missing posts from a feed and deduplicating."""
    job = Restatement(spark, args.output)
    return job.run(
        tables.RAW_POSTS.read(spark, args.input),
        tables.SUBMISSIONS.read(spark, args.feed),
    )


def hourly(spark: SparkSession, args: Namespace) -> DataFrame:
    """Upsert hourly metrics for the posts stored within a time range."""
    stored_at = col("stored_at")
    posts_df = tables.RAW_POSTS.read(spark, args.input).filter(
        (stored_at >= args.since) & (stored_at < args.until)
    )
    table = UpsertedMetrics(
        spark, args.output, "hour_start", _build_tracked_terms(args)
    )
    table.add(with_post_hour(posts_df), args.load)
    return table.changes(args.load)


def refresh(spark: SparkSession, args: Namespace) -> DataFrame:
    """Publish the dashboard's panels and word cloud from a metrics history."""
    job = Dashboard(spark, args.output, _build_tracked_terms(args))
    stop_words_df = _load_stop_words(spark, args)
    if args.polled and args.appended:
        raise ValueError(
            "--appended is for a history with joined texts, and cannot be combined with --polled"
        )
    if args.polled:
        return job.refresh_polled(
            PolledMetrics(spark, args.input, _build_tracked_terms(args)),
            stop_words_df,
            not args.plain,
        )
    publish = job.refresh_appended if args.appended else job.refresh
    return publish(
        tables.STORED_METRICS.read(spark, args.input, missing_ok=True),
        stop_words_df,
        not args.plain,
    )


def train(spark: SparkSession, args: Namespace) -> DataFrame:
    """Train and save a sentiment model from a raw table and its manual labels."""
    model = SentimentModel(spark, args.output)
    model.train(
        tables.RAW_POSTS.read(spark, args.input),
        tables.SENTIMENT_LABELS.read(spark, args.labels),
    )
    return model.weights()


def sketch(spark: SparkSession, args: Namespace) -> DataFrame:
    """Merge a raw table into the daily sketches of distinct entities."""
    sketches = DailySketches(spark, args.output)
    sketches.add(tables.RAW_POSTS.read(spark, args.input))
    return sketches.rolling()


# Maps each job to the options it accepts besides --input and --output.
BATCH_JOBS = {
    application: ("community", "tracked"),
    backfill: (),
    merge: ("seed",),
    dedup: (),
    compact: (),
    upgrade: (),
    poll: ("replay_from", "tracked"),
    poll_plain: ("tracked",),
    restate: ("feed",),
    hourly: ("span", "tracked"),
    refresh: ("stop_words", "weighted", "history", "tracked"),
    train: ("labels",),
    sketch: (),
}
STREAM_JOBS = {
    "application": (metrics.LiveApplication, ("community", "tracked")),
    "dashboard": (
        live.LiveDashboard,
        ("stop_words", "community", "tracked", "weighted"),
    ),
    "word-cloud": (live.LiveWordCloud, ("stop_words", "community")),
    "export": (feed.FeedExport, ("community",)),
    "dedup": (feed.FirstDeliveries, ()),
    "dedup-expiring": (feed.ExpiringDedup, ()),
    "alerts": (feed.WatchlistAlerts, ("watch_terms",)),
    "assemble": (wire.LineAssembly, ()),
    "ingest": (wire.Ingest, ()),
    "ingest-text": (wire.TextIngest, ()),
    "batch-metrics": (metrics.BatchMetrics, ("tracked",)),
    "window-metrics": (metrics.WindowMetrics, ("tracked",)),
    "summary": (dashboard.LiveSummary, ("stop_words", "tracked")),
    "top-words": (dashboard.DailyTopWords, ("stop_words",)),
    "sentiment": (dashboard.SentimentScoring, ("model",)),
    "first-seen": (mentions.FirstSeenEntities, ()),
    "estimates": (mentions.DistinctEntityEstimates, ()),
    "sliding-tickers": (mentions.SlidingTickerCounts, ("tracked",)),
    "sessions": (mentions.TickerSessions, ("tracked",)),
}


def _instant(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=timezone.utc)


def _keyword(text: str) -> tuple[str, str]:
    column, _, keyword = text.partition("=")
    if not keyword:
        raise argparse.ArgumentTypeError("expected COLUMN=WORD")
    return column, keyword


OPTIONS = {
    "community": {
        "--community": dict(default=DEFAULT_COMMUNITY, help="the community to follow")
    },
    "tracked": {
        "--tickers": dict(
            nargs="+", default=TICKERS, metavar="TICKER", help="the tickers to track"
        ),
        "--keywords": dict(
            nargs="+",
            type=_keyword,
            metavar="COLUMN=WORD",
            help="the keywords to count",
        ),
    },
    "stop_words": {
        "--stop-words": dict(
            help="path of the stop word table; by default Spark's English list"
        )
    },
    "watch_terms": {
        "--watch-terms": dict(required=True, help="path of the watch list table")
    },
    "labels": {
        "--labels": dict(required=True, help="path of the table of hand labels")
    },
    "model": {"--model": dict(required=True, help="output folder of the train job")},
    "feed": {"--feed": dict(required=True, help="path of the feed's table")},
    "seed": {"--seed": dict(help="a raw table from which to start a new target")},
    "replay_from": {
        "--replay-from": dict(
            type=int, help="load this arrival batch and all later ones again"
        )
    },
    "span": {
        "--since": dict(
            type=_instant,
            required=True,
            help="start of the span, in ISO format and by default UTC",
        ),
        "--until": dict(type=_instant, required=True, help="end of the span, excluded"),
        "--load": dict(
            type=int,
            required=True,
            help="the number of this load; a repeated number is ignored",
        ),
    },
    "weighted": {
        "--plain": dict(
            action="store_true",
            help="count every metrics row once, not once per ticker mention",
        ),
    },
    "history": {
        "--appended": dict(
            action="store_true",
            help="stored rows never change, so read only those that are new",
        ),
        "--polled": dict(
            action="store_true",
            help="the input is the output folder of the poll or application job",
        ),
    },
}


def _build_tracked_terms(args: Namespace) -> Tracked:
    return Tracked(dict(args.keywords or KEYWORDS), tuple(args.tickers))


def _load_stop_words(spark: SparkSession, args: Namespace) -> DataFrame:
    return (
        tables.STOP_WORDS.read(spark, args.stop_words)
        if args.stop_words
        else english_stop_words(spark)
    )


def _run_query(spark: SparkSession, args: Namespace) -> DataFrame:
    result_df = catalog()[args.name](spark, args.data)
    if args.output:
        result_df.write.parquet(args.output)
        return spark.read.parquet(args.output)
    return result_df


def _run_stream(spark: SparkSession, args: Namespace) -> DataFrame:
    option_factories = {
        "community": lambda: args.community,
        "tracked": lambda: _build_tracked_terms(args),
        "weighted": lambda: not args.plain,
        "stop_words": lambda: _load_stop_words(spark, args),
        "watch_terms": lambda: tables.WATCH_TERMS.read(spark, args.watch_terms),
        "model": lambda: SentimentModel(spark, args.model),
    }
    job_class, options = STREAM_JOBS[args.job]
    job = job_class(
        spark, args.output, **{name: option_factories[name]() for name in options}
    )
    job.follow(
        args.input, args.interval, args.max_files, args.format
    ).awaitTermination()
    return job.finish() if args.finish else job.result()


def _get_docstring_summary(obj: Callable) -> str:
    return obj.__doc__.splitlines()[0]


def _add_job(
    subparsers, name: str, job: Callable, options: Sequence[str]
) -> argparse.ArgumentParser:
    parser = subparsers.add_parser(
        name, help=_get_docstring_summary(job), description=_get_docstring_summary(job)
    )
    parser.add_argument("--input", required=True, help="the file or folder to read")
    parser.add_argument(
        "--output", required=True, help="the folder for the job's tables"
    )
    parser.add_argument(
        "--rows", type=int, default=20, help="how many rows of the result to print"
    )
    for option in options:
        for flag, settings in OPTIONS[option].items():
            parser.add_argument(flag, **settings)
    return parser


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tickertalk", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("queries", help="list the queries")

    query_parser = subparsers.add_parser("query", help="run a query on a data folder")
    query_parser.add_argument("name", choices=sorted(catalog()), metavar="NAME")
    query_parser.add_argument(
        "--data", required=True, help="the folder that holds the input tables"
    )
    query_parser.add_argument(
        "--output", help="a new folder in which to save the whole result as Parquet"
    )
    query_parser.add_argument(
        "--rows", type=int, default=20, help="how many rows of the result to print"
    )
    query_parser.set_defaults(action=_run_query)

    batch_subparsers = subparsers.add_parser(
        "run", help="run a batch job"
    ).add_subparsers(dest="job", required=True)
    for job, options in BATCH_JOBS.items():
        _add_job(batch_subparsers, job.__name__, job, options).set_defaults(action=job)

    stream_subparsers = subparsers.add_parser(
        "stream", help="run a streaming job"
    ).add_subparsers(dest="job", required=True)
    for name, (job, options) in STREAM_JOBS.items():
        stream_parser = _add_job(stream_subparsers, name, job, options)
        stream_parser.add_argument(
            "--interval",
            help='keep running, as in "30 seconds"; by default stop when caught up',
        )
        stream_parser.add_argument(
            "--max-files", type=int, help="the most files to take into one micro-batch"
        )
        stream_parser.add_argument(
            "--format",
            choices=("parquet", "json"),
            help="the format of the input files",
        )
        stream_parser.set_defaults(action=_run_stream, finish=False)
        if job is metrics.WindowMetrics:
            stream_parser.add_argument(
                "--finish",
                action="store_true",
                help="no more posts will come: close the open hours",
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    if args.command == "queries":
        for name, query in catalog().items():
            print(f"{name}: {_get_docstring_summary(query)}")
        return
    spark = SparkSession.getActiveSession() or build_session()
    args.action(spark, args).show(args.rows, truncate=60)
