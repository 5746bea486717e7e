"""The four dashboard summaries, from sales grouped no finer than they need.

Each summary reads rows with names, ``orders`` and ``revenue``: single staged
sales, or the pair table, which holds sales per restaurant and food and, apart
from those, sales per restaurant and customer.  Both pairs come from one pass
and are far fewer than the sales.  The stored pair table is keyed by the fact's
ids and left-joined to the dimensions for its names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platewise.functions.text import MONEY_SUM, key_text, packed_key

ID_COLUMNS = ["restaurant_id", "customer_id", "food_id"]


def single_sales(staged: DataFrame) -> DataFrame:
    """Staged sales as one order each."""
    return staged.select("restaurant_name", "first_name", "food_name", F.lit(1).alias("orders"),
                         F.col("food_cost").alias("revenue"))


def _pairs(sales: DataFrame, restaurant: str, customer: str, food: str, orders: Column, revenue: str) -> DataFrame:
    """Sales per restaurant and food (no customer) and per restaurant and customer (no food)."""
    r, c, f = F.col(restaurant), F.col(customer), F.col(food)
    return sales.groupingSets([[r, f], [r, c]], r, c, f).agg(
        (F.grouping(food) == 0).alias("by_food"), orders.cast("long").alias("orders"),
        F.sum(revenue).cast(MONEY_SUM).alias("revenue"))


def pairs_from_staged(staged: DataFrame) -> DataFrame:
    return _pairs(staged, "restaurant_name", "first_name", "food_name", F.count(F.lit(1)), "food_cost")


def reduce_fact(fact: DataFrame) -> DataFrame:
    """The pair table of fact rows, by their ids."""
    packed = fact.withColumns({c: packed_key(c) for c in ID_COLUMNS})
    return _pairs(packed, *ID_COLUMNS, F.count("transaction_id"), "food_cost").withColumns({c: key_text(c) for c in ID_COLUMNS})


def merge_reduced(*parts: DataFrame) -> DataFrame:
    """Add pair tables together (orders and revenue are additive)."""
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    total = union.withColumns({c: packed_key(c) for c in ID_COLUMNS}).groupBy(*ID_COLUMNS, "by_food").agg(
        F.sum("orders").cast("long").alias("orders"), F.sum("revenue").cast(MONEY_SUM).alias("revenue"))
    return total.withColumns({c: key_text(c) for c in ID_COLUMNS})


def name_reduced(reduced: DataFrame, dim_restaurant: DataFrame, dim_customer: DataFrame,
                 dim_food: DataFrame) -> DataFrame:
    """A pair table with the names of its ids; an id without a dimension row has none."""
    r = dim_restaurant.select(F.col("id").alias("restaurant_id"), "restaurant_name")
    c = dim_customer.select(F.col("id").alias("customer_id"), "first_name")
    f = dim_food.select(F.col("id").alias("food_id"), "food_name")
    return (reduced.join(r, "restaurant_id", "left").join(c, "customer_id", "left").join(f, "food_id", "left")
            .drop(*ID_COLUMNS))


def restaurant_visits(sales: DataFrame) -> DataFrame:
    """Distinct customers and visits (sales) per restaurant."""
    return visits_of_customers(sales.groupBy("restaurant_name", "first_name").agg(F.sum("orders").alias("visit_count")))


def visits_of_customers(per_customer: DataFrame) -> DataFrame:
    """The same from the visits of each customer."""
    return per_customer.groupBy("restaurant_name").agg(
        F.count("first_name").cast("long").alias("unique_visitors_count"),
        F.sum("visit_count").cast("long").alias("visitors_count"),
    )


def restaurant_earnings(sales: DataFrame) -> DataFrame:
    """Sum of cost per restaurant."""
    return sales.groupBy("restaurant_name").agg(F.sum("revenue").cast(MONEY_SUM).alias("earnings"))


def food_sales(sales: DataFrame) -> DataFrame:
    """Orders and revenue per restaurant and food."""
    return sales.groupBy("restaurant_name", "food_name").agg(
        F.sum("orders").cast("long").alias("total_orders"),
        F.sum("revenue").cast(MONEY_SUM).alias("total_revenue"),
    )


def customer_visits(sales: DataFrame) -> DataFrame:
    """Visits and spend per restaurant and customer."""
    return sales.groupBy("restaurant_name", "first_name").agg(
        F.sum("orders").cast("long").alias("visit_count"),
        F.sum("revenue").cast(MONEY_SUM).alias("total_spent"),
    )
