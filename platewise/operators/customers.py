"""How customers come back to a restaurant."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from platewise.functions.text import MONEY_SUM, business_day


def returning_customers(staged: DataFrame) -> DataFrame:
    """Per restaurant, week of first visits and weeks since: the customers who came, and what they spent.

    Days come from the sales files' names, so late files change the counts and not
    the weeks; sales of files without a date are left out.  Weeks start on Monday.
    """
    week = F.date_trunc("week", business_day("filename")).cast("date")
    weekly = (staged.select("restaurant_name", "first_name", "food_cost", week.alias("week")).where("week is not null")
              .groupBy("restaurant_name", "first_name", "week").agg(F.sum("food_cost").alias("spend")))
    first = F.min("week").over(Window.partitionBy("restaurant_name", "first_name"))
    later = weekly.withColumn("first_week", first).groupBy("restaurant_name", "first_week", "week").agg(
        F.count("*").alias("customers"), F.sum("spend").cast(MONEY_SUM).alias("earnings"))
    all_customers = F.max(F.when(F.col("week") == F.col("first_week"), F.col("customers"))).over(
        Window.partitionBy("restaurant_name", "first_week"))
    return later.select(
        "restaurant_name", "first_week", (F.datediff("week", "first_week") / 7).cast("int").alias("weeks_later"), "customers",
        all_customers.alias("first_week_customers"), "earnings")
