"""CLI command handlers. Each handler's docstring is used as its help text."""

from argparse import Namespace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from chartmill import catalogue
from chartmill.dashboard.controls import build_filter_menus
from chartmill.dashboard.filters import Selection
from chartmill.dashboard.panels import sort_for_display
from chartmill.dashboard.serving import Dashboard
from chartmill.functions.times import utc_now
from chartmill.incremental.archive import EntryArchive, backfill_weekly_fact
from chartmill.incremental.artists import ArtistTable
from chartmill.incremental.charts import refresh_chart_history
from chartmill.incremental.history import GenreHistory
from chartmill.incremental.tracks import CurrentTracks
from chartmill.plans import relations
from chartmill.plans.export import export_marts
from chartmill.plans.load import REJECTED, load_week
from chartmill.plans.models import ALL_MODELS, describe_models, publish_models
from chartmill.plans.refresh import FAILED, refresh
from chartmill.quality.checks import CHECK_ID_SCHEMA, run_checks
from chartmill.quality.supply import find_charts_to_refetch
from chartmill.sources import versions
from chartmill.sources.fetch import fetch_charts
from chartmill.sources.landing import land_documents, read_feed_files, read_landed
from chartmill.sources.warehouse import Warehouse
from chartmill.streaming.jobs import run_job

# Exit codes. argparse uses 2 for usage errors.
EXIT_SUCCESS = 0
ERROR = 1
EXIT_CHECKS_FAILED = 3
EXIT_LOAD_REJECTED = 4

# Row limit that fits the whole dashboard page: about 75 metrics, plus three per market.
PAGE_LINES = 1_000


def fetch(spark: SparkSession, options: Namespace) -> None:
    """Fetch the listed charts into the landing folder."""
    sources = spark.read.parquet(options.sources)
    today = utc_now().date()
    week = options.week or today - timedelta(today.isoweekday() % 7)
    if options.only_failed:
        archived = _read_entries(spark, options.archived) if options.archived else None
        failed = find_charts_to_refetch(
            sources, read_landed(spark, options.landing, week), archived
        )
        sources = failed.withColumnRenamed("snapshot_date", "listed_on")
    land_documents(fetch_charts(sources, week), options.landing)


def land(spark: SparkSession, options: Namespace) -> None:
    """Add externally fetched documents to the landing folder."""
    if options.format == "json":
        documents = read_feed_files(spark, options.documents)
    else:
        documents = spark.read.parquet(options.documents)
    land_documents(documents, options.landing)


def load(spark: SparkSession, options: Namespace) -> int:
    """Overwrite the raw tables with one week's landed documents."""
    load_args = (options.landing, options.run_time, options.week)
    report = load_week(
        _get_warehouse(spark, options), *load_args, per_market=options.per_market
    )
    print(
        f"{report.status}: {report.track_rows} raw tracks, {report.artist_rows} raw artists"
    )
    return EXIT_LOAD_REJECTED if report.status == REJECTED else EXIT_SUCCESS


def models(spark: SparkSession, options: Namespace) -> None:
    """Publish the staging views and rebuild the marts."""
    warehouse = _get_warehouse(spark, options)
    publish_models(warehouse)
    _show(describe_models(warehouse), len(ALL_MODELS))


def checks(spark: SparkSession, options: Namespace) -> int:
    """Run the declared data quality checks on the published models."""
    rules = (*options.checks, *options.references)
    result = run_checks(_get_warehouse(spark, options), rules)
    _show(result.report.orderBy("passed", *CHECK_ID_SCHEMA), len(rules))
    return EXIT_SUCCESS if result.passed else EXIT_CHECKS_FAILED


def weekly_run(spark: SparkSession, options: Namespace) -> int:
    """Run load, models and checks; pass the same run time to resume a stopped run."""
    status = refresh(
        _get_warehouse(spark, options),
        options.landing,
        options.run_time,
        checks=(*options.checks, *options.references),
        stop_after=options.stop_after,
        retry_delay_seconds=options.retry_delay,
        per_market=options.per_market,
    )
    print(f"{status}: run {options.run_time.isoformat()}")
    return {FAILED: EXIT_CHECKS_FAILED, REJECTED: EXIT_LOAD_REJECTED}.get(
        status, EXIT_SUCCESS
    )


def export(spark: SparkSession, options: Namespace) -> None:
    """Write both marts as CSV."""
    export_marts(_get_warehouse(spark, options), options.to)


def dashboard(spark: SparkSession, options: Namespace) -> None:
    """Show the dashboard's filter choices, metrics and track list from exported CSV files."""
    selection = Selection(options.market, options.genre, options.category)
    with Dashboard.from_files(spark, options.files) as app:
        tracks = app.tracks(selection, options.search)
        _show(build_filter_menus(app.choices()), PAGE_LINES)
        _show(sort_for_display(app.page(selection)), PAGE_LINES)
        _show(tracks, options.rows)


def history(spark: SparkSession, options: Namespace) -> None:
    """Merge the loaded week into the persistent track, artist and genre history tables."""
    warehouse = _get_warehouse(spark, options)
    tracks = warehouse.read(relations.RAW_TRACKS)
    artists = warehouse.read(relations.RAW_ARTISTS)
    CurrentTracks(spark, f"{options.to}/tracks").merge(tracks)
    ArtistTable(spark, f"{options.to}/artists").merge(tracks, artists)
    GenreHistory(spark, f"{options.to}/genres").merge(artists)


def archive(spark: SparkSession, options: Namespace) -> None:
    """Merge landed documents for one week or all weeks into the entry archive."""
    documents = read_landed(spark, options.landing, options.week)
    EntryArchive(spark, options.to).merge_documents(documents)


def backfill(spark: SparkSession, options: Namespace) -> None:
    """Backfill a date range of the weekly fact table from the archive or a plain entries table."""
    entries = _read_entries(spark, options.entries)
    backfill_weekly_fact(entries, options.to, options.first_week, options.last_week)


def chart_history(spark: SparkSession, options: Namespace) -> int:
    """Merge landed documents and corrections into the chart metric marts and validate them."""
    marts = refresh_chart_history(
        _read_entries(spark, options.entries), options.landing, options.to
    )
    _show(marts.report, PAGE_LINES)
    return EXIT_SUCCESS if marts.passed else EXIT_CHECKS_FAILED


def stream(spark: SparkSession, options: Namespace) -> None:
    """Run a streaming job on all data that has arrived since its last run."""
    reader_options = (
        {"maxFilesPerTrigger": str(options.batch_files)} if options.batch_files else {}
    )
    result = run_job(spark, options.job, options.source, options.to, **reader_options)
    if options.save:
        result.write.parquet(options.save)


def query(spark: SparkSession, options: Namespace) -> None:
    """Run a built-in query on a folder of input tables."""
    result = catalogue.discover_queries()[options.name](spark, options.data)
    if options.save:
        result.write.parquet(options.save)
    else:
        _show(result, options.rows)


def _read_entries(spark: SparkSession, path: str) -> DataFrame:
    is_archive = versions.newest(spark, path) > 0
    return EntryArchive(spark, path).read() if is_archive else spark.read.parquet(path)


def _get_warehouse(spark: SparkSession, options: Namespace) -> Warehouse:
    return Warehouse(spark, options.warehouse, options.prefix)


def _show(rows: DataFrame, count: int) -> None:
    rows.show(count, truncate=60)
