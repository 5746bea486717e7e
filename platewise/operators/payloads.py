"""Order-value payloads: JSON maps of order id to amount."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewise.operators.messages import NUMBER_TYPES

AMOUNT = "decimal(30,12)"
TOTAL_WORK = "decimal(38,12)"
TOTAL = "decimal(28,2)"
REPORT_PREFIX = "Total order value is: "


def parse_payloads(payloads: DataFrame) -> DataFrame:
    """Each payload with ``valid`` and its map of order id to exact amount.

    A repeated order id keeps its last value, whatever the others were.  Valid
    means a JSON object whose every kept value is a number that an amount can
    hold.  The session must allow duplicate keys
    (``spark.sql.variant.allowDuplicateKeys``), which the library sets.
    """
    payloads.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    # The parser stops behind the first value.  Text behind it breaks at least one of two enclosing values.
    listed = F.try_parse_json(F.concat(F.lit("["), "payload", F.lit("]")))
    named = F.try_parse_json(F.concat(F.lit('{"p":'), "payload", F.lit("}")))
    as_map = F.when(listed.isNotNull(), F.try_variant_get(named, "$.p", "map<string,variant>"))
    numeric = F.forall(F.map_values("_m"), lambda v: F.coalesce(
        F.schema_of_variant(v).rlike(NUMBER_TYPES) & v.try_cast(AMOUNT).isNotNull(), F.lit(False)))
    valid = F.col("_m").isNotNull() & F.coalesce(numeric, F.lit(False))
    amounts = F.transform_values("_m", lambda k, v: v.try_cast(AMOUNT))
    return payloads.select("payload_id", as_map.alias("_m")).select(
        "payload_id", valid.alias("valid"), F.when(valid, amounts).alias("orders_map"))


def payload_lines(payloads: DataFrame) -> DataFrame:
    """One row per valid payload and order id with its amount."""
    parsed = parse_payloads(payloads).where(F.col("valid"))
    return parsed.select("payload_id", F.explode("orders_map").alias("order_id", "amount"))


def payload_totals(payloads: DataFrame) -> DataFrame:
    """Per payload: validity, order count, exact total in cents, report line."""
    parsed = parse_payloads(payloads)
    total = F.aggregate(
        F.map_values("orders_map"), F.lit(0).cast(TOTAL_WORK), lambda acc, x: (acc + x).cast(TOTAL_WORK)
    )
    rounded = F.round(total, 2).cast(TOTAL)
    return parsed.select(
        "payload_id", "valid",
        F.when(F.col("valid"), F.size("orders_map")).cast("long").alias("orders"),
        F.when(F.col("valid"), rounded).alias("total_order_value"),
    ).withColumn("display", F.concat(F.lit(REPORT_PREFIX), F.col("total_order_value").cast("string")))
