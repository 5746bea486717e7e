"""The star schema: hashed keys, name dimensions, source dimension, fact.

Keys are MD5 hashes of the names, so the fact is keyed without looking up
any dimension and keying needs no shuffle.  Each function has a closed form
over many batches that equals applying the batches one by one in load order
(each batch upserts the names it contains), and an incremental form used by
the hourly job: select rows above the target's high-water mark, then upsert.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewise.functions.text import hashed_key, key_timestamp

# Dimension name -> staged name column.
DIMENSIONS = {"restaurant": "restaurant_name", "customer": "first_name", "food": "food_name"}
FACT_COLUMNS = ["transaction_id", "restaurant_id", "customer_id", "food_id", "food_cost", "loaded_at"]


def surrogate_keys(staged: DataFrame) -> DataFrame:
    """Every distinct staged name per kind with its hashed id."""
    stacked = staged.select(
        F.explode(F.array(*[
            F.struct(F.lit(kind).alias("kind"), F.col(col).alias("name")) for kind, col in DIMENSIONS.items()
        ])).alias("p")
    ).select("p.kind", "p.name")
    return stacked.distinct().withColumn("id", hashed_key("name"))


def name_dimension(staged: DataFrame, name_col: str) -> DataFrame:
    """One keyed row per distinct name with the latest batch containing it."""
    return (
        staged.groupBy(name_col).agg(F.max("loaded_at").alias("loaded_at"))
        .select(hashed_key(name_col).alias("id"), name_col, "loaded_at")
    )


def source_dimension(staged: DataFrame) -> DataFrame:
    """One keyed row per loaded file and load time that kept a staged row."""
    return (
        staged.select("filename", "loaded_at").distinct()
        .select(hashed_key("filename", key_timestamp("loaded_at")).alias("id"), "filename", "loaded_at")
    )


def fact_rows(staged: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Staged sales with the three names replaced by their hashed keys; ``keep`` names further columns."""
    return staged.select(
        "transaction_id",
        hashed_key("restaurant_name").alias("restaurant_id"),
        hashed_key("first_name").alias("customer_id"),
        hashed_key("food_name").alias("food_id"),
        "food_cost",
        "loaded_at",
        *keep,
    )


def high_water_mark(table: DataFrame | None, col: str = "loaded_at"):
    """The target's newest load time, or None when it is absent or empty."""
    if table is None:
        return None
    return table.agg(F.max(col)).first()[0]


def new_rows(df: DataFrame, mark, col: str = "loaded_at") -> DataFrame:
    """Rows strictly newer than the mark; all rows when there is no mark."""
    return df if mark is None else df.where(F.col(col) > F.lit(mark))


def upsert(existing: DataFrame | None, incoming: DataFrame, key: str | list[str]) -> DataFrame:
    """Replace rows whose key arrives again, insert new keys, keep the rest."""
    if existing is None:
        return incoming
    keys = [key] if isinstance(key, str) else list(key)
    kept = existing.join(incoming.select(*keys), keys, "left_anti")
    return kept.unionByName(incoming)


def upsert_name_dimension(existing: DataFrame | None, staged: DataFrame, name_col: str) -> DataFrame:
    """One hourly step of a name dimension: new rows, then upsert by id."""
    incoming = name_dimension(new_rows(staged, high_water_mark(existing)), name_col)
    return upsert(existing, incoming, "id")


def upsert_source_dimension(existing: DataFrame | None, staged: DataFrame) -> DataFrame:
    incoming = source_dimension(new_rows(staged, high_water_mark(existing)))
    return upsert(existing, incoming, "id")


def new_rows_by_batch(staged: DataFrame, mark) -> DataFrame:
    """What an incremental model would take: kept rows and cost per batch."""
    from platewise.operators.clean import staged_per_batch

    return staged_per_batch(new_rows(staged, mark))
