"""Ready-to-run jobs: each takes a session and a data folder and returns the
result as a DataFrame.  The folder holds the landed tables as Parquet
(``landing_files``, ``landing_rows``, ``sale_messages``, ``order_payloads``);
the landing jobs also accept a landing folder of CSV files instead.  Reports also
accept the folder of a warehouse, and then read its stored summaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platewise.operators import (
    clean,
    customers,
    ingest,
    messages,
    payloads,
    profile,
    rankings,
    reports,
    sketches,
    star,
)
from platewise.plans import unified
from platewise.plans.corrections import CorrectedWarehouse
from platewise.plans.feed import SummaryFeed
from platewise.plans.fresh import FreshBuild
from platewise.plans.pages import Dashboard
from platewise.plans.partners import PartnerExports
from platewise.plans.stored import StoredBuild
from platewise.plans.trends import DailyTrend, VisitorEstimates
from platewise.plans.warehouse import Warehouse
from platewise.session import apply_runtime_conf, new_work_dir
from platewise.sources import landing, tables


#: Stored tables that the data checks hold against the fact.
CHECKED_TABLES = ["dim_restaurant", "dim_customer", "dim_food", "restaurant_visits", "restaurant_earnings", "food_sales", "customer_visits"]


def _build(spark: SparkSession, root: str) -> FreshBuild:
    apply_runtime_conf(spark)
    return StoredBuild.find(spark, root) or FreshBuild.from_folder(spark, root)


def _shared(spark: SparkSession, root: str, what: str = "pairs", restaurant: str | None = None) -> FreshBuild:
    """A build with one intermediate materialised once, for multi-part reports."""
    return _build(spark, root).shared(what, restaurant)


# Landing area and loading ----------------------------------------------------

def landing_file_listing(spark: SparkSession, root: str) -> DataFrame:
    """Candidate CSV files with the batch time of the run that loads them."""
    return _build(spark, root).candidates.select("file_id", "path", "arrived_at", "loaded_at")


def csv_header_columns(spark: SparkSession, root: str) -> DataFrame:
    """Every listed file's header split into ordered column names."""
    return landing.header_columns(_build(spark, root).listing)


def parse_landing_lines(spark: SparkSession, root: str) -> DataFrame:
    """Fields of every data line of candidate files, by header name."""
    return _build(spark, root).parsed.select(
        "file_id", "line_no", *landing.PARSED_COLUMNS, "malformed")


def infer_column_types(spark: SparkSession, root: str) -> DataFrame:
    """A type per column name of candidate files, inferred from values."""
    b = _build(spark, root)
    profiled = landing.parse_records(b.candidates, b.records, keep_arrays=True).where(~F.col("malformed"))
    return ingest.infer_column_types(b.candidates, profiled)


def validate_landing_files(spark: SparkSession, root: str) -> DataFrame:
    """Per candidate file: data lines, malformed lines, missing columns."""
    return _build(spark, root).validated.drop("header")


def load_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Each candidate file with its batch and status after validation."""
    return _build(spark, root).manifest


def load_raw_batches(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows of all accepted batches with file name, load time and id."""
    return _build(spark, root).raw


def header_variants(spark: SparkSession, root: str) -> DataFrame:
    """Header layouts in use with their file, BOM and line counts."""
    b = _build(spark, root)
    return ingest.header_variants(b.candidates, b.records)


def transaction_id_check(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows, distinct ids and well-formed ids of the raw load."""
    return ingest.transaction_id_check(_build(spark, root).raw)


def duplicate_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Candidate files that repeat an earlier file's content."""
    b = _build(spark, root)
    return ingest.duplicate_deliveries(b.candidates, b.lines)


def batch_load_report(spark: SparkSession, root: str) -> DataFrame:
    """Per hourly batch: status, files, records, bad lines, staged amount."""
    b = _build(spark, root)
    return reports.batch_load_report(b.manifest, b.staged)


# Cleaning --------------------------------------------------------------------

def clean_sales(spark: SparkSession, root: str) -> DataFrame:
    """Staged sales of all accepted batches."""
    return _build(spark, root).staged


def trim_names(spark: SparkSession, root: str) -> DataFrame:
    """Each raw name spelling with its trimmed form."""
    return clean.trim_report(_build(spark, root).raw)


def round_cost(spark: SparkSession, root: str) -> DataFrame:
    """Each raw cost with its value in cents."""
    return clean.round_report(_build(spark, root).raw)


def incomplete_rows_report(spark: SparkSession, root: str) -> DataFrame:
    """Per loaded file: rows staging keeps and drops, NULLs per column."""
    return clean.incomplete_rows_report(_build(spark, root).raw)


# Star schema -----------------------------------------------------------------

def surrogate_keys(spark: SparkSession, root: str) -> DataFrame:
    """Hashed keys of every staged restaurant, customer and food name."""
    return star.surrogate_keys(_build(spark, root).staged)


def incremental_new_rows(spark: SparkSession, root: str, mark=None) -> DataFrame:
    """Staged rows above a target's high-water mark, per load batch."""
    return star.new_rows_by_batch(_build(spark, root).staged, mark).select("loaded_at", "rows", "cost_total")


def dim_restaurant(spark: SparkSession, root: str) -> DataFrame:
    return _build(spark, root).dim_restaurant


def dim_customer(spark: SparkSession, root: str) -> DataFrame:
    return _build(spark, root).dim_customer


def dim_food(spark: SparkSession, root: str) -> DataFrame:
    return _build(spark, root).dim_food


def dim_source(spark: SparkSession, root: str) -> DataFrame:
    return _build(spark, root).dim_source


def fact_sales(spark: SparkSession, root: str) -> DataFrame:
    return _build(spark, root).fact


def sorted_dimensions(spark: SparkSession, root: str) -> DataFrame:
    b = _build(spark, root)
    return rankings.sorted_dimensions(b.dim_restaurant, b.dim_customer, b.dim_food)


# Summaries -------------------------------------------------------------------

def restaurant_visits(spark: SparkSession, root: str) -> DataFrame:
    return _build(spark, root).restaurant_visits


def restaurant_earnings(spark: SparkSession, root: str) -> DataFrame:
    return _build(spark, root).restaurant_earnings


def food_sales(spark: SparkSession, root: str) -> DataFrame:
    return _build(spark, root).food_sales


def customer_visits(spark: SparkSession, root: str) -> DataFrame:
    return _build(spark, root).customer_visits


def food_totals(spark: SparkSession, root: str) -> DataFrame:
    return rankings.food_totals(_build(spark, root).food_sales)


def customer_totals(spark: SparkSession, root: str) -> DataFrame:
    return rankings.customer_totals(_build(spark, root).customer_visits)


def approx_unique_visitors(spark: SparkSession, root: str) -> DataFrame:
    """Distinct visitors per restaurant merged from per-batch sketches."""
    states = sketches.visitor_sketches(_build(spark, root).staged)
    return sketches.merge_visitor_sketches(states)


# Rankings and dashboard ------------------------------------------------------

def most_popular_dish_fresh_build(spark: SparkSession, root: str) -> DataFrame:
    """The most-ordered dish at each restaurant, built from landing data."""
    return _build(spark, root).most_popular_dish()


def top_food_per_restaurant(spark: SparkSession, root: str, restaurant: str | None = None) -> DataFrame:
    return rankings.top_food_per_restaurant(reports.filter_restaurant(_build(spark, root).food_sales, restaurant))


def top_revenue_food_per_restaurant(spark: SparkSession, root: str, restaurant: str | None = None) -> DataFrame:
    return rankings.top_revenue_food_per_restaurant(reports.filter_restaurant(_build(spark, root).food_sales, restaurant))


def top_customer_per_restaurant(spark: SparkSession, root: str, restaurant: str | None = None) -> DataFrame:
    return rankings.top_customer_per_restaurant(reports.filter_restaurant(_build(spark, root).customer_visits, restaurant))


def favorite_restaurant_per_customer(spark: SparkSession, root: str, restaurant: str | None = None) -> DataFrame:
    return rankings.favorite_restaurant_per_customer(reports.filter_restaurant(_build(spark, root).customer_visits, restaurant))


def most_visited_restaurant(spark: SparkSession, root: str) -> DataFrame:
    return rankings.most_visited_restaurant(_build(spark, root).restaurant_visits)


def most_unique_visitors(spark: SparkSession, root: str) -> DataFrame:
    return rankings.most_unique_visitors(_build(spark, root).restaurant_visits)


def top_earning_restaurant(spark: SparkSession, root: str) -> DataFrame:
    return rankings.top_earning_restaurant(_build(spark, root).restaurant_earnings)


def top_selling_food(spark: SparkSession, root: str) -> DataFrame:
    return rankings.top_selling_food(_build(spark, root).food_sales)


def top_revenue_food(spark: SparkSession, root: str) -> DataFrame:
    return rankings.top_revenue_food(_build(spark, root).food_sales)


def most_frequent_customer(spark: SparkSession, root: str) -> DataFrame:
    return rankings.most_frequent_customer(_build(spark, root).customer_visits)


def customer_with_most_restaurants(spark: SparkSession, root: str) -> DataFrame:
    return rankings.customer_with_most_restaurants(_build(spark, root).customer_visits)


def ranked_food_sales(spark: SparkSession, root: str) -> DataFrame:
    return rankings.ranked_food_sales(_build(spark, root).food_sales)


def ranked_customer_visits(spark: SparkSession, root: str) -> DataFrame:
    return rankings.ranked_customer_visits(_build(spark, root).customer_visits)


def raw_sales_profile(spark: SparkSession, root: str) -> DataFrame:
    """What each column of the raw sales holds."""
    return profile.profile_columns(_build(spark, root).raw)


def returning_customers(spark: SparkSession, root: str) -> DataFrame:
    """How many customers come back to a restaurant, week by week after their first visit."""
    return customers.returning_customers(_build(spark, root).staged)


def restaurant_list(spark: SparkSession, root: str) -> DataFrame:
    return reports.restaurant_list(_build(spark, root).dim_restaurant)


def filter_restaurant(spark: SparkSession, root: str, restaurant: str | None = None) -> DataFrame:
    return reports.filter_restaurant(_build(spark, root).customer_visits, restaurant)


def kpi_panel(spark: SparkSession, root: str, restaurant: str | None = None) -> DataFrame:
    return _shared(spark, root, restaurant=restaurant).kpi_panel(restaurant)


def kpi_panel_all_selections(spark: SparkSession, root: str) -> DataFrame:
    b = _shared(spark, root)
    return reports.kpi_panel_all_selections(b.restaurant_visits, b.restaurant_earnings, b.food_sales,
                                            b.customer_visits, reports.restaurant_list(b.restaurant_visits))


def restaurant_series(spark: SparkSession, root: str, restaurant: str | None = None) -> DataFrame:
    b = _build(spark, root)
    return reports.restaurant_series(b.restaurant_visits, b.restaurant_earnings, restaurant)


def restaurant_scorecard(spark: SparkSession, root: str) -> DataFrame:
    b = _shared(spark, root)
    return reports.restaurant_scorecard(b.restaurant_visits, b.restaurant_earnings, b.food_sales,
                                        b.customer_visits)


def data_quality_report(spark: SparkSession, root: str, warehouse_root: str | None = None) -> DataFrame:
    """Checks of the stored warehouse, after the hourly job has loaded what is due."""
    wh = _refreshed(spark, root, warehouse_root, "checked")
    if wh.current_version() is None:  # nothing was accepted, so the tables have no rows
        empty = _build(spark, root)
        return reports.data_quality_report(empty.fact, *(getattr(empty, name) for name in CHECKED_TABLES))
    return reports.data_quality_report(wh.fact(), *map(wh.table, CHECKED_TABLES))


def correct_reingested_sales(spark: SparkSession, root: str, warehouse_root: str | None = None) -> DataFrame:
    """Restaurant totals without sales of files that were replaced or sent twice.

    The hourly job runs up to the middle of the landed hours and then to the end,
    and the totals are corrected after both, so that later files take back stored sales.
    """
    build = _build(spark, root)
    wh = Warehouse(spark, warehouse_root or new_work_dir(spark, "corrected"))
    corrected, times = CorrectedWarehouse(wh), _batch_times(build)
    for until in [times[len(times) // 2], None] if times else []:
        wh.run(build.listing, build.lines, until=until)
        corrected.correct(build.listing, build.lines)
    return corrected.restaurants()


def _refreshed(spark: SparkSession, root: str, warehouse_root: str | None, label: str) -> Warehouse:
    """A warehouse with every landed hour loaded."""
    apply_runtime_conf(spark)
    wh = Warehouse(spark, warehouse_root or new_work_dir(spark, label))
    wh.run(*tables.landing_source(spark, root))
    return wh


def restaurant_daily_trend(spark: SparkSession, root: str, warehouse_root: str | None = None) -> DataFrame:
    """Visits, visitors and earnings per restaurant and business day, with the hour that last revised them."""
    trend = DailyTrend(_refreshed(spark, root, warehouse_root, "trend"))
    trend.revise()
    return trend.table()


def approx_unique_visitors_merge(spark: SparkSession, root: str, warehouse_root: str | None = None) -> DataFrame:
    """Estimated distinct visitors in each batch and up to it, from stored sketches."""
    estimates = VisitorEstimates(_refreshed(spark, root, warehouse_root, "estimates"))
    estimates.merge()
    return estimates.table()


def summary_change_feed(spark: SparkSession, root: str, warehouse_root: str | None = None) -> DataFrame:
    """The summary values that each batch changed, with their old and new state."""
    feed = SummaryFeed(_refreshed(spark, root, warehouse_root, "feed"))
    feed.publish()
    return feed.table()


def dashboard_pages(spark: SparkSession, root: str, warehouse_root: str | None = None) -> DataFrame:
    """Every page of the dashboard, for all restaurants and for each single one."""
    dashboard = Dashboard(_refreshed(spark, root, warehouse_root, "dashboard"))
    dashboard.refresh()
    return dashboard.pages()


# Partners' exports -----------------------------------------------------------

def _loaded_exports(spark: SparkSession, root: str, warehouse_root: str | None) -> PartnerExports:
    exports = PartnerExports(spark, warehouse_root or new_work_dir(spark, "partners"))
    exports.load(tables.export_lines(spark, root))
    return exports


def load_partner_exports(spark: SparkSession, root: str, warehouse_root: str | None = None) -> DataFrame:
    """Every record of partners' exports, in whatever dialect, with its extra columns."""
    return _loaded_exports(spark, root, warehouse_root).raw()


def partner_sales(spark: SparkSession, root: str, warehouse_root: str | None = None) -> DataFrame:
    """Clean sales of the partners' exports that hold no bad record."""
    return _loaded_exports(spark, root, warehouse_root).sales()


def unified_restaurants(spark: SparkSession, root: str, warehouse_root: str | None = None) -> DataFrame:
    """Restaurants over files, messages and partners' exports, all spellings of a name as one."""
    work = warehouse_root or new_work_dir(spark, "unified")
    sources = {"file": _build(spark, root).staged, "message": message_sales(spark, root), "partner": partner_sales(spark, root, f"{work}/partners")}
    return unified.unified_restaurants(*unified.unify(sources, work))


# Message log -----------------------------------------------------------------

def _parsed_messages(spark: SparkSession, root: str) -> DataFrame:
    apply_runtime_conf(spark)
    return messages.parse_records(messages.message_records(tables.sale_messages(spark, root)))


def parse_sale_messages(spark: SparkSession, root: str) -> DataFrame:
    return _parsed_messages(spark, root).select(
        "partition_id", "msg_offset", "produced_at", "valid", *messages.SALE_FIELDS)


def quarantine_bad_messages(spark: SparkSession, root: str) -> DataFrame:
    return messages.quarantine(_parsed_messages(spark, root))


def dedupe_sale_messages(spark: SparkSession, root: str) -> DataFrame:
    return messages.first_records(_parsed_messages(spark, root))


def message_sales(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned sales from the message log, once per event."""
    return messages.clean_events(messages.first_records(_parsed_messages(spark, root)))


def late_messages(spark: SparkSession, root: str) -> DataFrame:
    return messages.late_events(messages.first_records(_parsed_messages(spark, root)))


def windowed_restaurant_sales(spark: SparkSession, root: str) -> DataFrame:
    return messages.hourly_restaurant_sales(message_sales(spark, root))


def message_restaurant_summary(spark: SparkSession, root: str) -> DataFrame:
    return messages.restaurant_summary(message_sales(spark, root))


# Order payloads --------------------------------------------------------------

def order_payload_lines(spark: SparkSession, root: str) -> DataFrame:
    apply_runtime_conf(spark)
    return payloads.payload_lines(tables.order_payloads(spark, root))


def order_payload_totals(spark: SparkSession, root: str) -> DataFrame:
    apply_runtime_conf(spark)
    return payloads.payload_totals(tables.order_payloads(spark, root))



# The hourly warehouse job ----------------------------------------------------

def _batch_times(build: FreshBuild) -> list:
    """Batch times of the candidate files (one per hour of data, a small list)."""
    return sorted(r[0] for r in build.candidates.select("loaded_at").distinct().collect())


def refresh_warehouse(spark: SparkSession, root: str, warehouse_root: str | None = None) -> DataFrame:
    """Run the hourly job over every due batch and report per restaurant.

    The warehouse is written below ``warehouse_root`` (default: a new folder
    below the shared checkpoint folder); the result is read back from the
    written summaries.
    """
    apply_runtime_conf(spark)
    wh = Warehouse(spark, warehouse_root or new_work_dir(spark, "warehouse"))
    wh.run(*tables.landing_source(spark, root))
    return wh.restaurant_report()


def restart_after_stop(spark: SparkSession, root: str, warehouse_root: str | None = None) -> DataFrame:
    """Drill: stop the job between batches and inside one, then restart it.

    The job runs to the middle batch and stops after a commit; the next run
    is cut off after its raw load (its files stay ``started``); the restart
    redoes that batch with its recorded batch time and runs to the end.
    Returns fact rows and cost per committed batch.
    """
    build = _build(spark, root)
    listing, lines = build.listing, build.lines
    times = _batch_times(build)
    wh = Warehouse(spark, warehouse_root or new_work_dir(spark, "restart"))
    if times:
        wh.run(listing, lines, until=times[len(times) // 2])
        interrupted = wh.plan(listing, lines, until=times[(3 * len(times)) // 4])
        wh.record(interrupted, interrupted.rejected)
        if interrupted.accepted:
            wh.record(interrupted, interrupted.accepted, "started")
            wh.load_raw(interrupted, listing, lines)
    wh.run(listing, lines)
    return wh.batch_totals()


def retry_failed_batch(spark: SparkSession, root: str, warehouse_root: str | None = None) -> DataFrame:
    """Drill: a batch fails after its raw load and fact write, then is retried.

    The failed run wrote raw, staging, dimensions and the fact partition but
    never committed; the retry keeps the recorded batch time and overwrites
    only that batch's partitions, so no sale is added twice or lost.
    """
    build = _build(spark, root)
    listing, lines = build.listing, build.lines
    times = _batch_times(build)
    wh = Warehouse(spark, warehouse_root or new_work_dir(spark, "retry"))
    if times:
        first = times[len(times) // 3]
        wh.run(listing, lines, until=first)
        failed = wh.plan(listing, lines, until=times[len(times) // 2])
        wh.record(failed, failed.rejected)
        if failed.accepted:
            wh.record(failed, failed.accepted, "started")
            wh.load_raw(failed, listing, lines)
            wh.stage(failed)
            wh.update_star(failed)
        wh.run(listing, lines, until=times[len(times) // 2])
        wh.run(listing, lines, until=times[len(times) // 2])
    wh.run(listing, lines)
    return wh.batch_totals()


def sniff_csv_dialect(spark: SparkSession, root: str) -> DataFrame:
    """Delimiter, quoting, header presence and column types per candidate file."""
    from platewise.operators.dialect import sniff_dialect

    b = _build(spark, root)
    return sniff_dialect(b.candidates, b.records)


def sales_by_channel(spark: SparkSession, root: str) -> DataFrame:
    """Visits and earnings per restaurant from files and from the message log."""
    return reports.sales_by_channel(_build(spark, root).staged, message_sales(spark, root))


def name_variants(spark: SparkSession, root: str) -> DataFrame:
    """Staged names that differ only by letter case."""
    return reports.name_variants(_build(spark, root).staged)
