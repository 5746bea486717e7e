"""Dashboard datasets: selector list, filtered summaries, KPI panel, charts,
per-restaurant scorecards, and load and data-quality reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewise.functions.text import MONEY_SUM, money_text
from platewise.operators import rankings as R

# Headline labels of the KPI panel, in display order.
KPI_LABELS = ["Most Visited", "Most Unique Visitors", "Top Earnings",
              "Top Selling Food", "Most Profitable Food", "Most Frequent Customer"]


def restaurant_list(dim_restaurant: DataFrame) -> DataFrame:
    return dim_restaurant.select("restaurant_name")


def filter_restaurant(summary: DataFrame, restaurant: str | None = None) -> DataFrame:
    """Rows of one restaurant, or all rows when no restaurant is selected.

    The name is bound as a literal value, never spliced into SQL text.
    """
    if restaurant is None:
        return summary
    return summary.where(F.col("restaurant_name") == F.lit(restaurant))


def _kpi_row(df: DataFrame, label: str, winner: str, measure: str, money: bool,
             keep: tuple[str, ...] = ()) -> DataFrame:
    """A KPI row: the label, the winner, its measure and the display text."""
    m = F.col(measure).cast(MONEY_SUM)
    display = money_text(measure) if money else F.col(measure).cast("long").cast("string")
    return df.select(*keep, F.lit(label).alias("label"), F.col(winner).alias("winner"), m.alias("measure"),
                     display.alias("display"))


def kpi_panel(visits: DataFrame, earnings: DataFrame, food_sales: DataFrame,
              customer_visits: DataFrame, restaurant: str | None = None) -> DataFrame:
    """The six headline metrics for a selection (None: all restaurants)."""
    v = filter_restaurant(visits, restaurant)
    e = filter_restaurant(earnings, restaurant)
    f = filter_restaurant(food_sales, restaurant)
    c = filter_restaurant(customer_visits, restaurant)
    parts = [
        _kpi_row(R.most_visited_restaurant(v), KPI_LABELS[0], "restaurant_name", "visitors_count", False),
        _kpi_row(R.most_unique_visitors(v), KPI_LABELS[1], "restaurant_name", "unique_visitors_count", False),
        _kpi_row(R.top_earning_restaurant(e), KPI_LABELS[2], "restaurant_name", "earnings", True),
        _kpi_row(R.top_selling_food(f), KPI_LABELS[3], "food_name", "total_orders", False),
        _kpi_row(R.top_revenue_food(f), KPI_LABELS[4], "food_name", "total_revenue", True),
        _kpi_row(R.most_frequent_customer(c), KPI_LABELS[5], "first_name", "visit_count", False),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def kpi_panel_all_selections(visits: DataFrame, earnings: DataFrame, food_sales: DataFrame,
                             customer_visits: DataFrame, restaurants: DataFrame) -> DataFrame:
    """The KPI panel for no selection and for every listed restaurant.

    Per-restaurant panels are computed for all restaurants at once with
    per-group rankings, never with a loop over restaurants.  With a single
    restaurant selected, its summary rows are the only candidates, so the
    food and customer winners are that restaurant's top rows among named
    foods and customers.
    """
    overall = kpi_panel(visits, earnings, food_sales, customer_visits).select(
        F.lit(None).cast("string").alias("selection"), "*")
    chosen = restaurants.select(F.col("restaurant_name").alias("selection")).distinct()

    def per(df: DataFrame) -> DataFrame:
        return df.join(chosen, df["restaurant_name"] == chosen["selection"])

    v, e = per(visits), per(earnings)
    named_food = food_sales.where(F.col("food_name").isNotNull())
    named_cust = customer_visits.where(F.col("first_name").isNotNull())
    top_food = R.first_per_group(per(named_food), ["selection"], R.ranking(["total_orders", "total_revenue"], ["food_name"]))
    top_rev = R.first_per_group(per(named_food), ["selection"], R.ranking(["total_revenue", "total_orders"], ["food_name"]))
    top_cust = R.first_per_group(per(named_cust), ["selection"], R.ranking(["visit_count", "total_spent"], ["first_name"]))

    def rows(df: DataFrame, label: str, winner: str, measure: str, money: bool) -> DataFrame:
        return _kpi_row(df, label, winner, measure, money, keep=("selection",))

    single = (
        rows(v, KPI_LABELS[0], "restaurant_name", "visitors_count", False)
        .unionByName(rows(v, KPI_LABELS[1], "restaurant_name", "unique_visitors_count", False))
        .unionByName(rows(e, KPI_LABELS[2], "restaurant_name", "earnings", True))
        .unionByName(rows(top_food, KPI_LABELS[3], "food_name", "total_orders", False))
        .unionByName(rows(top_rev, KPI_LABELS[4], "food_name", "total_revenue", True))
        .unionByName(rows(top_cust, KPI_LABELS[5], "first_name", "visit_count", False))
    )
    return overall.unionByName(single)


def restaurant_series(visits: DataFrame, earnings: DataFrame, restaurant: str | None = None) -> DataFrame:
    """The three bar-chart series as (restaurant_name, metric, value) rows."""
    v = filter_restaurant(visits, restaurant).select(
        "restaurant_name",
        F.col("visitors_count").cast(MONEY_SUM).alias("visitors_count"),
        F.col("unique_visitors_count").cast(MONEY_SUM).alias("unique_visitors_count"),
    )
    counts = v.unpivot("restaurant_name", ["visitors_count", "unique_visitors_count"], "metric", "value")
    money = filter_restaurant(earnings, restaurant).select(
        "restaurant_name", F.lit("earnings").alias("metric"), F.col("earnings").cast(MONEY_SUM).alias("value"))
    return counts.unionByName(money)


def restaurant_scorecard(visits: DataFrame, earnings: DataFrame, food_sales: DataFrame,
                         customer_visits: DataFrame) -> DataFrame:
    """One row per restaurant: its measures and its top food, dish and guest."""
    def keyed(df: DataFrame, cols: dict[str, str]) -> DataFrame:
        return df.select(F.col("restaurant_name").alias("_r"), *[F.col(s).alias(d) for s, d in cols.items()])

    e = keyed(earnings, {"earnings": "earnings"})
    tf = keyed(R.top_food_per_restaurant(food_sales), {"food_name": "top_food", "total_orders": "top_food_orders"})
    tr = keyed(R.top_revenue_food_per_restaurant(food_sales),
               {"food_name": "top_revenue_food", "total_revenue": "top_food_revenue"})
    tc = keyed(R.top_customer_per_restaurant(customer_visits),
               {"first_name": "top_customer", "visit_count": "top_customer_visits"})
    out = visits
    for other in (e, tf, tr, tc):
        out = out.join(other, out["restaurant_name"].eqNullSafe(other["_r"]), "left").drop("_r")
    return out.select("restaurant_name", "visitors_count", "unique_visitors_count", "earnings", "top_food",
                      "top_food_orders", "top_revenue_food", "top_food_revenue", "top_customer",
                      "top_customer_visits")


def batch_load_report(manifest: DataFrame, staged: DataFrame) -> DataFrame:
    """Per hourly batch: status, files, records, bad lines and staged amount."""
    per_batch = manifest.groupBy("batch_id", "loaded_at").agg(
        F.first("status").alias("status"),
        F.count(F.lit(1)).alias("files"),
        F.sum("row_count").cast("long").alias("records"),
        F.sum("bad_rows").cast("long").alias("bad_rows"),
    )
    kept = staged.groupBy("loaded_at").agg(
        F.count(F.lit(1)).alias("_rows"), F.sum("food_cost").alias("_cost"))
    return per_batch.join(kept, "loaded_at", "left").select(
        "batch_id", "loaded_at", "status", "files", "records", "bad_rows",
        F.coalesce("_rows", F.lit(0)).cast("long").alias("staged_rows"),
        F.coalesce(F.col("_cost"), F.lit(0)).cast(MONEY_SUM).alias("staged_cost"),
    )


def data_quality_report(fact: DataFrame, dim_restaurant: DataFrame, dim_customer: DataFrame,
                        dim_food: DataFrame, visits: DataFrame, earnings: DataFrame,
                        food_sales: DataFrame, customer_visits: DataFrame) -> DataFrame:
    """Warehouse checks as (check_name, failing) rows; six must be zero.

    Each check is a whole-table aggregate or anti join.  Their one-row
    results are stacked as (metric, value) rows and folded by a single
    aggregation, so no table is ever paired with another row by row.
    """
    def metric(df: DataFrame, name: str, value: F.Column) -> DataFrame:
        return df.agg(value.cast("decimal(38,2)").alias("value")).select(F.lit(name).alias("metric"), "value")

    def orphans(key: str, dim: DataFrame) -> DataFrame:
        return fact.join(dim.select(F.col("id").alias(key)), key, "left_anti")

    empty_id = F.md5(F.lit(""))
    metrics = [
        metric(fact, "rows", F.count(F.lit(1))),
        metric(fact, "ids", F.countDistinct("transaction_id")),
        metric(fact, "negative_cost", F.sum((F.col("food_cost") < 0).cast("long"))),
        metric(fact, "empty_name", F.sum(((F.col("restaurant_id") == empty_id) | (F.col("food_id") == empty_id)
                                          | (F.col("customer_id") == empty_id)).cast("long"))),
        metric(orphans("restaurant_id", dim_restaurant), "orphan_restaurant", F.count(F.lit(1))),
        metric(orphans("customer_id", dim_customer), "orphan_customer", F.count(F.lit(1))),
        metric(orphans("food_id", dim_food), "orphan_food", F.count(F.lit(1))),
        metric(visits, "visits", F.sum("visitors_count")),
        metric(earnings, "earnings", F.sum("earnings")),
        metric(food_sales, "revenue", F.sum("total_revenue")),
        metric(customer_visits, "spent", F.sum("total_spent")),
    ]
    stacked = metrics[0]
    for m in metrics[1:]:
        stacked = stacked.unionByName(m)
    folded = stacked.agg(*[
        F.coalesce(F.max(F.when(F.col("metric") == name, F.col("value"))), F.lit(0)).alias(name)
        for name in ("rows", "ids", "negative_cost", "empty_name", "orphan_restaurant", "orphan_customer",
                     "orphan_food", "visits", "earnings", "revenue", "spent")
    ])

    def cents(c: F.Column) -> F.Column:
        return (F.abs(c) * 100).cast("long")

    checks = {
        "orphan_restaurant": F.col("orphan_restaurant"),
        "orphan_customer": F.col("orphan_customer"),
        "orphan_food": F.col("orphan_food"),
        "duplicate_transaction_id": F.col("rows") - F.col("ids"),
        "visits_mismatch": F.abs(F.col("visits") - F.col("rows")),
        "earnings_mismatch": cents(F.col("earnings") - F.col("revenue")) + cents(F.col("earnings") - F.col("spent")),
        "empty_name": F.col("empty_name"),
        "negative_cost": F.col("negative_cost"),
    }
    return folded.select(F.explode(F.array(*[
        F.struct(F.lit(name).alias("check_name"), expr.cast("long").alias("failing")) for name, expr in checks.items()
    ])).alias("c")).select("c.check_name", "c.failing")


def sales_by_channel(file_sales: DataFrame, message_sales: DataFrame) -> DataFrame:
    """Visits and earnings per restaurant from files, from messages and both.

    Names are the only link between the two sources, so rows meet on the
    exact restaurant name; distinct visitors are counted over both.
    """
    def tagged(df: DataFrame, channel: str) -> DataFrame:
        return df.select("restaurant_name", "first_name", "food_cost", F.lit(channel).alias("channel"))

    both = tagged(file_sales, "file").unionByName(tagged(message_sales, "message"))
    per_customer = both.groupBy("restaurant_name", "first_name").agg(
        F.sum((F.col("channel") == "file").cast("long")).alias("fv"),
        F.sum((F.col("channel") == "message").cast("long")).alias("mv"),
        F.sum(F.when(F.col("channel") == "file", F.col("food_cost"))).alias("fe"),
        F.sum(F.when(F.col("channel") == "message", F.col("food_cost"))).alias("me"),
    )
    return per_customer.groupBy("restaurant_name").agg(
        F.sum("fv").cast("long").alias("file_visits"),
        F.sum("mv").cast("long").alias("message_visits"),
        F.coalesce(F.sum("fe"), F.lit(0)).cast(MONEY_SUM).alias("file_earnings"),
        F.coalesce(F.sum("me"), F.lit(0)).cast(MONEY_SUM).alias("message_earnings"),
        F.count("first_name").cast("long").alias("unique_visitors_count"),
    )


def name_variants(staged: DataFrame) -> DataFrame:
    """Names that differ only by letter case, per kind, with their sales.

    Each spelling stays its own restaurant, customer or food; the report
    shows where spellings may be one real name.
    """
    stacked = staged.select(F.explode(F.array(
        F.struct(F.lit("restaurant").alias("kind"), F.col("restaurant_name").alias("name")),
        F.struct(F.lit("customer").alias("kind"), F.col("first_name").alias("name")),
        F.struct(F.lit("food").alias("kind"), F.col("food_name").alias("name")),
    )).alias("n")).select("n.kind", "n.name")
    spellings = stacked.groupBy("kind", "name").agg(F.count(F.lit(1)).alias("sales"))
    folded = spellings.withColumn("folded", F.lower("name"))
    groups = folded.groupBy("kind", "folded").agg(F.count(F.lit(1)).alias("spellings"))
    return folded.join(groups.where(F.col("spellings") > 1), ["kind", "folded"]).select(
        "kind", "folded", "name", F.col("sales").cast("long").alias("sales"), F.col("spellings").cast("long"))
