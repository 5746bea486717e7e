"""Winners and rankings over the summaries.

Ties are broken deterministically: by the measure, then its companion
measure, both descending, then by name ascending with NULL names last.
Top-1 per group is a row_number window filtered to 1, which Spark plans with
a group limit on both sides of the shuffle; the overall top-1 is a
``limit(1)`` over an ordering, planned as a distributed top-k.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from platewise.functions.text import MONEY_SUM
from platewise.operators.ordering import with_position


def ranking(measures: list[str], names: list[str]) -> list[Column]:
    return [F.desc_nulls_last(m) for m in measures] + [F.asc_nulls_last(n) for n in names]


def first_per_group(df: DataFrame, group_cols: list[str], order: list[Column]) -> DataFrame:
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def first_overall(df: DataFrame, order: list[Column]) -> DataFrame:
    return df.orderBy(*order).limit(1)


# Summaries with their measure order and the name that breaks ties.
def top_food_per_restaurant(food_sales: DataFrame) -> DataFrame:
    return first_per_group(food_sales, ["restaurant_name"],
                           ranking(["total_orders", "total_revenue"], ["food_name"]))


def top_revenue_food_per_restaurant(food_sales: DataFrame) -> DataFrame:
    return first_per_group(food_sales, ["restaurant_name"],
                           ranking(["total_revenue", "total_orders"], ["food_name"]))


def top_customer_per_restaurant(customer_visits: DataFrame) -> DataFrame:
    return first_per_group(customer_visits, ["restaurant_name"],
                           ranking(["visit_count", "total_spent"], ["first_name"]))


def favorite_restaurant_per_customer(customer_visits: DataFrame) -> DataFrame:
    top = first_per_group(customer_visits, ["first_name"],
                          ranking(["visit_count", "total_spent"], ["restaurant_name"]))
    return top.select("first_name", "restaurant_name", "visit_count")


def food_totals(food_sales: DataFrame) -> DataFrame:
    """Orders and revenue per food over all restaurants (named foods only)."""
    return food_sales.where(F.col("food_name").isNotNull()).groupBy("food_name").agg(
        F.sum("total_orders").cast("long").alias("total_orders"),
        F.sum("total_revenue").cast(MONEY_SUM).alias("total_revenue"),
    )


def customer_totals(customer_visits: DataFrame) -> DataFrame:
    """Visits and spend per customer over all restaurants (named only)."""
    return customer_visits.where(F.col("first_name").isNotNull()).groupBy("first_name").agg(
        F.sum("visit_count").cast("long").alias("visit_count"),
        F.sum("total_spent").cast(MONEY_SUM).alias("total_spent"),
    )


def most_visited_restaurant(restaurant_visits: DataFrame) -> DataFrame:
    return first_overall(restaurant_visits, ranking(["visitors_count"], ["restaurant_name"])).select(
        "restaurant_name", "visitors_count")


def most_unique_visitors(restaurant_visits: DataFrame) -> DataFrame:
    return first_overall(restaurant_visits, ranking(["unique_visitors_count"], ["restaurant_name"])).select(
        "restaurant_name", "unique_visitors_count")


def top_earning_restaurant(restaurant_earnings: DataFrame) -> DataFrame:
    return first_overall(restaurant_earnings, ranking(["earnings"], ["restaurant_name"])).select(
        "restaurant_name", "earnings")


def top_selling_food(food_sales: DataFrame) -> DataFrame:
    return first_overall(food_totals(food_sales), ranking(["total_orders", "total_revenue"], ["food_name"])).select(
        "food_name", "total_orders")


def top_revenue_food(food_sales: DataFrame) -> DataFrame:
    return first_overall(food_totals(food_sales), ranking(["total_revenue", "total_orders"], ["food_name"])).select(
        "food_name", "total_revenue")


def most_frequent_customer(customer_visits: DataFrame) -> DataFrame:
    return first_overall(customer_totals(customer_visits),
                         ranking(["visit_count", "total_spent"], ["first_name"])).select("first_name", "visit_count")


def customer_with_most_restaurants(customer_visits: DataFrame) -> DataFrame:
    """The customer seen at the most distinct restaurants, then most visits.

    Summary rows are unique per (restaurant, customer), so counting named
    restaurants per customer counts distinct restaurants without a distinct
    aggregation.
    """
    per_customer = customer_visits.where(F.col("first_name").isNotNull()).groupBy("first_name").agg(
        F.count("restaurant_name").cast("long").alias("restaurants"),
        F.sum("visit_count").cast("long").alias("visit_count"),
    )
    return first_overall(per_customer, ranking(["restaurants", "visit_count"], ["first_name"]))


def ranked_food_sales(food_sales: DataFrame) -> DataFrame:
    order = ranking(["total_revenue", "total_orders"], ["restaurant_name", "food_name"])
    return with_position(food_sales, order).select(
        "position", "restaurant_name", "food_name", "total_orders", "total_revenue")


def ranked_customer_visits(customer_visits: DataFrame) -> DataFrame:
    order = ranking(["visit_count", "total_spent"], ["restaurant_name", "first_name"])
    return with_position(customer_visits, order).select(
        "position", "restaurant_name", "first_name", "visit_count", "total_spent")


def sorted_dimensions(dim_restaurant: DataFrame, dim_customer: DataFrame, dim_food: DataFrame) -> DataFrame:
    """Every name dimension in ascending name order with its position."""
    stacked = (
        dim_restaurant.select(F.lit("restaurant").alias("dimension"), F.col("restaurant_name").alias("name"), "id")
        .unionByName(dim_customer.select(F.lit("customer").alias("dimension"), F.col("first_name").alias("name"), "id"))
        .unionByName(dim_food.select(F.lit("food").alias("dimension"), F.col("food_name").alias("name"), "id"))
    )
    return with_position(stacked, [F.asc_nulls_last("name")], group_cols=["dimension"]).select(
        "dimension", "position", "name", "id")
