"""Command-line interface with one subcommand per job."""

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame

from candlemill import schemas
from candlemill.bars.coverage import price_requests
from candlemill.plans import (
    backfill,
    catalog,
    factors,
    judging,
    mining,
    news,
    prices,
    watchlist,
)
from candlemill.plans.retirement import retire_weak_factors
from candlemill.plans.vetting import vet_candidates
from candlemill.queries import all_queries
from candlemill.research.mining import Search
from candlemill.schemas import TableSpec
from candlemill.session import build_session
from candlemill.sources.tables import read_path, read_stream
from candlemill.store import Commit, Store
from candlemill.store.constraints import Refused, bulk_append
from candlemill.streaming.daily_bars import follow_daily_bars
from candlemill.streaming.ingest import follow_bar_batches, follow_news
from candlemill.streaming.live_macd import follow_macd
from candlemill.streaming.vendor_health import follow_vendor_health

_TABLES = {spec.name: spec for spec in (*schemas.STORE_TABLES, *schemas.JOB_TABLES)}

# Jobs that take a store and one input table.
_INPUT_JOBS: dict[str, tuple[Callable, TableSpec]] = {
    "append-bars": (prices.append_bar_batches, schemas.RAW_BARS),
    "append-articles": (news.append_article_batches, schemas.RAW_ARTICLES),
    "plan-price-calls": (backfill.plan_price_calls, schemas.REQUESTS),
    "plan-shared-calls": (backfill.plan_shared_calls, schemas.REQUESTS),
    "plan-gap-calls": (backfill.plan_gap_calls, schemas.REQUESTS),
    "plan-news-calls": (backfill.plan_news_calls, schemas.REQUESTS),
    "plan-watchlist-prices": (backfill.plan_watchlist_calls, schemas.WATCHLIST),
    "plan-watchlist-news": (backfill.plan_watchlist_news_calls, schemas.WATCHLIST),
    "plan-retries": (backfill.plan_compact_retries, schemas.PAYLOADS),
    "replay-edits": (catalog.replay_edits, schemas.CATALOG_EDITS),
}
# Jobs whose price API calls can be paginated to fit vendor row limits.
_PAGED_JOBS = ("plan-price-calls", "plan-watchlist-prices", "watchlist-flow")

# Jobs that take only a store.
_STORE_JOBS: dict[str, Callable] = {
    "adjust-bars": prices.adjust_bars,
    "score-factors": catalog.measure_scores,
    "track-factors": catalog.track_performance,
    "evaluate-formulas": factors.evaluate_catalog,
    "train-news-model": judging.train_impact_model,
    "summarize-news": news.fill_summaries,
}

_STREAMS: dict[str, tuple[Callable, TableSpec]] = {
    "bars": (follow_bar_batches, schemas.RAW_BARS),
    "news": (follow_news, schemas.PAYLOADS),
    "daily-bars": (follow_daily_bars, schemas.PAYLOADS),
    "macd": (follow_macd, schemas.RAW_BARS),
    "vendor-health": (follow_vendor_health, schemas.PAYLOADS),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand and print or write its result."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "queries":
        for name, query in all_queries().items():
            print(f"{name:32}{_summary(query)}")
        return
    if args.command != "query" and not args.store:
        parser.error(f"{args.command} needs --store")

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("candlemill").setLevel(logging.INFO)
    spark = build_session(args.master)
    try:
        if args.command == "query":
            result = all_queries()[args.query](spark, args.folder)
        else:
            result = args.run(Store.open(spark, args.store, args.seed), args)
    except Refused as exc:
        raise SystemExit(f"Refused: {exc}") from exc
    if isinstance(result, Commit):
        print(f"Wrote {result.rows} rows as version {result.version}.")
    elif isinstance(result, DataFrame) and args.output:
        result.write.parquet(args.output)
    elif isinstance(result, DataFrame):
        result.show(args.rows, truncate=60)


def _run_price_flow(store: Store, args: argparse.Namespace) -> DataFrame:
    """Serve price requests from stored bars and landed responses, and refresh their factors."""
    paths = args.requests, args.payloads
    return prices.run_price_flow(store.spark, *paths, store.path, args.run_id)


def _run_watchlist_flow(store: Store, args: argparse.Namespace) -> DataFrame:
    """Build price requests and API calls from a watchlist, serve them and refresh their factors."""
    paths = args.watchlist, args.payloads, store.path
    return watchlist.run_watchlist_flow(
        store.spark, *paths, args.run_id, paged=args.paged
    )


def _append_impacts(store: Store, args: argparse.Namespace) -> Commit:
    """Append the news impact batches that contain only valid impacts."""
    batches = read_path(store.spark, args.impact_batches, schemas.IMPACT_BATCHES)
    return news.append_impact_batches(store, batches, args.run_id)


def _classify_news(store: Store, args: argparse.Namespace) -> DataFrame:
    """Ingest landed articles and classify their impact per ticker with the saved model."""
    return judging.judge_new_articles(store.spark, args.payloads, store.path)


def _mine_factors(store: Store, args: argparse.Namespace) -> DataFrame:
    """Search for new factors and save the best to the catalog."""
    search = Search(args.generations, args.beam, args.ingredients, args.holdout_from)
    return mining.mine_into_catalog(store, args.keep, search)


def _evaluate_candidates(store: Store, args: argparse.Namespace) -> DataFrame:
    """Evaluate candidate formulas and store those whose Sharpe ratio meets the threshold."""
    return vet_candidates(store, dict(args.candidates), args.threshold)


def _run_news_flow(store: Store, args: argparse.Namespace) -> Commit:
    """Ingest new articles from landed responses."""
    return news.run_news_flow(store.spark, args.payloads, store.path)


def _refresh_factors(store: Store, args: argparse.Namespace) -> Commit:
    """Recompute the built-in factors for the requested series (all series by default)."""
    if not args.requests:
        return factors.refresh_series(store, store.read(schemas.PRICE_VOLUME))
    requests = read_path(store.spark, args.requests, schemas.REQUESTS)
    return factors.refresh_series(store, price_requests(requests))


def _prune_factors(store: Store, args: argparse.Namespace) -> Commit:
    """Delete catalog factors whose Sharpe ratio is below the threshold."""
    return catalog.prune(store, args.threshold)


def _retire_factors(store: Store, args: argparse.Namespace) -> DataFrame:
    """Rescore the catalog and delete low-scoring factors with no dependents, and their values."""
    return retire_weak_factors(store, args.threshold, args.run_id)


def _publish_news_factor(store: Store, args: argparse.Namespace) -> DataFrame:
    """Store the time-decayed sum of each ticker's news impacts as a factor."""
    return factors.publish_news_pressure(
        store, args.name, timedelta(hours=args.half_life)
    )


def _load(store: Store, args: argparse.Namespace) -> Commit:
    """Append Parquet files to a table by column position, enforcing its constraints."""
    return bulk_append(store, _TABLES[args.table], store.spark.read.parquet(args.path))


def _show(store: Store, args: argparse.Namespace) -> DataFrame:
    """Show or export any table, including rejects, manifests and live results."""
    return store.table(_TABLES[args.table]).read(provenance=True)


def _compact(store: Store, args: argparse.Namespace) -> Commit:
    """Rewrite a table in key order and list the superseded folders."""
    table = store.table(_TABLES[args.table])
    commit = table.compact()
    print(*table.superseded_folders(), sep="\n")
    return commit


def _sql(store: Store, args: argparse.Namespace) -> DataFrame:
    """Run SQL against the five store tables, binding ? placeholders by position."""
    return store.sql(args.statement, args.parameters)


def _stream(store: Store, args: argparse.Namespace) -> None:
    """Stream from a landing folder until all files are processed or, with --every, until stopped."""
    start_stream, source_spec = _STREAMS[args.stream]
    stream_df = read_stream(
        store.spark, args.landing, source_spec, args.files_per_batch
    )
    start_stream(store, stream_df, args.every).awaitTermination()


def _run_input_job(store: Store, args: argparse.Namespace) -> object:
    job, source_spec = _INPUT_JOBS[args.command]
    job_kwargs = {"paged": args.paged} if args.command in _PAGED_JOBS else {}
    return job(
        store,
        read_path(store.spark, getattr(args, source_spec.name), source_spec),
        **job_kwargs,
    )


def _run_store_job(store: Store, args: argparse.Namespace) -> object:
    return _STORE_JOBS[args.command](store)


def _summary(func: Callable) -> str:
    return func.__doc__.splitlines()[0].replace("``", "")


def _parse_parameter(text: str) -> object:
    try:
        return json.loads(text)
    except ValueError:
        return text


def _parse_candidate(text: str) -> tuple[str, str]:
    name, _, formula = map(str.strip, text.partition("="))
    if not (name and formula):
        raise argparse.ArgumentTypeError(f"{text!r} is not of the form NAME=FORMULA")
    return name, formula


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="candlemill", description="Market-data jobs on Spark."
    )
    parser.add_argument("--store", help="the store's folder; created if absent")
    parser.add_argument(
        "--seed", help="folder of plain Parquet tables to start a new store from"
    )
    parser.add_argument("--master", help="Spark master, unless spark-submit names it")
    parser.add_argument(
        "--output", help="write a resulting table to this new Parquet folder"
    )
    parser.add_argument(
        "--rows", type=int, default=20, help="rows of a resulting table to print"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")

    choices = {"table": _TABLES, "stream": _STREAMS, "query": all_queries()}

    def add_command(
        name: str,
        handler: Callable | None,
        *positional: str,
        summary: str | None = None,
    ):
        summary = summary or _summary(handler)
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(run=handler)
        for argument in positional:
            help_text = "one of %(choices)s" if argument in choices else None
            subparser.add_argument(
                argument,
                choices=choices.get(argument),
                metavar=argument,
                help=help_text,
            )
        return subparser

    add_command("queries", None, summary="List the ready-made queries.")
    add_command(
        "query",
        None,
        "query",
        "folder",
        summary="Run a query on a folder of plain tables.",
    )
    retire_parser = add_command("retire-factors", _retire_factors)
    retire_parser.add_argument("threshold", type=float)
    for resumable_parser in (
        retire_parser,
        add_command("price-flow", _run_price_flow, "requests", "payloads"),
        add_command("watchlist-flow", _run_watchlist_flow, "watchlist", "payloads"),
        add_command("append-impacts", _append_impacts, "impact_batches"),
    ):
        resumable_parser.add_argument(
            "--run-id",
            required=True,
            help="names this run; give it again to resume after a stop",
        )
    add_command("news-flow", _run_news_flow, "payloads")
    add_command("judge-news", _classify_news, "payloads")
    publish_parser = add_command("publish-news-factor", _publish_news_factor)
    publish_parser.add_argument("--name", default="news_pressure")
    publish_parser.add_argument("--half-life", type=float, default=72, help="in hours")
    mine_parser = add_command("mine-factors", _mine_factors)
    mine_parser.add_argument("--keep", type=int, default=10)
    for search_param in ("generations", "beam", "ingredients"):
        mine_parser.add_argument(
            f"--{search_param}", type=int, default=getattr(Search, search_param)
        )
    mine_parser.add_argument("--holdout-from", type=datetime.fromisoformat)
    vet_parser = add_command("vet-factors", _evaluate_candidates)
    vet_parser.add_argument(
        "candidates", nargs="+", type=_parse_candidate, metavar="NAME=FORMULA"
    )
    vet_parser.add_argument("--threshold", type=float, default=0.5)
    for name, (job, source_spec) in _INPUT_JOBS.items():
        add_command(name, _run_input_job, source_spec.name, summary=_summary(job))
    for name in _PAGED_JOBS:
        subparsers.choices[name].add_argument(
            "--paged", action="store_true", help="cut calls to their vendor's row limit"
        )
    for name, job in _STORE_JOBS.items():
        add_command(name, _run_store_job, summary=_summary(job))
    add_command("refresh-factors", _refresh_factors).add_argument("--requests")
    add_command("prune-factors", _prune_factors).add_argument("threshold", type=float)
    add_command("load", _load, "table", "path")
    add_command("show", _show, "table")
    add_command("compact", _compact, "table")
    add_command("sql", _sql, "statement").add_argument(
        "parameters", nargs="*", type=_parse_parameter
    )
    stream_parser = add_command("stream", _stream, "stream", "landing")
    stream_parser.add_argument("--every", help='trigger interval, such as "30 seconds"')
    stream_parser.add_argument("--files-per-batch", type=int)
    return parser
