"""Sales of all sources in one table, with every spelling of a name counted as one.

Spellings are one name if they differ only in white space at the ends, in letter
case, or in how accents are composed.  Below the root folder, ``name_spellings``
says which spelling belongs to which name, and ``all_sales`` holds every sale with
its source; each run writes its own ``run`` partition.
"""

from __future__ import annotations

import unicodedata
import uuid
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from platewise.functions.text import MONEY_SUM

#: Unicode white space.
WHITE_SPACE = "\t\n\v\f\r \x85\xa0\u1680" + "".join(map(chr, range(0x2000, 0x200B))) + "\u2028\u2029\u202f\u205f\u3000"


def folded(name: str) -> str:
    """The form that all spellings of a name share."""
    decomposed = unicodedata.normalize("NFD", name.strip(WHITE_SPACE))
    return unicodedata.normalize("NFD", decomposed.casefold())


@F.pandas_udf(StringType())
def folded_names(names: pd.Series) -> pd.Series:
    return names.map(folded, na_action="ignore")


def unify(sources: dict[str, DataFrame], root: str) -> tuple[DataFrame, DataFrame]:
    """Store the sales (restaurant_name, first_name, food_cost) of each source and the names' spellings; returns both."""
    run = uuid.uuid4().hex
    sales = reduce(DataFrame.unionByName, [s.select(F.lit(source).alias("source"), "restaurant_name", "first_name", "food_cost") for source, s in sources.items()])
    sales.withColumn("run", F.lit(run)).write.mode("append").partitionBy("run").parquet(f"{root}/all_sales")
    spark = sales.sparkSession
    stored = spark.read.schema(sales.schema).parquet(f"{root}/all_sales/run={run}")
    pairs = F.array(*[F.struct(F.lit(kind).alias("kind"), F.col(column).alias("spelling")) for kind, column in
                      (("restaurant", "restaurant_name"), ("customer", "first_name"))])
    # Distinct first: only they leave the JVM to be folded.
    names = stored.select(F.explode(pairs).alias("p")).select("p.*").distinct().withColumn("name", folded_names("spelling"))
    names.withColumn("run", F.lit(run)).write.mode("append").partitionBy("run").parquet(f"{root}/name_spellings")
    return stored, spark.read.schema(names.schema).parquet(f"{root}/name_spellings/run={run}")


def unified_restaurants(sales: DataFrame, spellings: DataFrame) -> DataFrame:
    """Visits, distinct visitors and earnings per restaurant, under its most frequent spelling."""
    known = lambda kind, column, name: spellings.where(F.col("kind") == kind).select(F.col("spelling").alias(column), F.col("name").alias(name))
    # Sales are added up by spelling before any join, so a hot restaurant is few rows.
    summed = sales.groupBy("restaurant_name", "first_name").agg(F.count("*").alias("sales"), F.sum("food_cost").alias("amount"))
    named = summed.join(known("restaurant", "restaurant_name", "restaurant"), "restaurant_name").join(known("customer", "first_name", "customer"), "first_name")
    measure = [F.sum("sales").alias("sales"), F.sum("amount").alias("amount")]
    visitors = named.groupBy("restaurant", "customer").agg(*measure).groupBy("restaurant").agg(
        F.sum("sales").alias("visitors_count"), F.count("*").alias("unique_visitors_count"), F.sum("amount").cast(MONEY_SUM).alias("earnings"))
    written = named.groupBy("restaurant", "restaurant_name").agg(F.sum("sales").alias("sales")).groupBy("restaurant").agg(
        F.min_by("restaurant_name", F.struct(-F.col("sales"), "restaurant_name")).alias("restaurant_name"), F.count("*").alias("spellings"))
    return visitors.join(written, "restaurant").select("restaurant_name", "spellings", "visitors_count", "unique_visitors_count", "earnings")
