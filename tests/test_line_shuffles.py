"""The lines of many files travel between tasks once, whatever is joined to them."""

import datetime as dt

from pyspark.sql import functions as F

from platewise.functions.csv import field_values, is_well_quoted
from platewise.operators import summaries
from platewise.sources import landing

HEADER = "restaurant_names,food_names,first_name,food_cost"


def _landed(spark):
    at = dt.datetime(2024, 5, 1, 10)
    files = [(i, f"raw/sales_{i}.csv", HEADER, at + dt.timedelta(hours=i % 3), 10) for i in range(9)]
    lines = [(i, n, f"inn {i},soup,Ann {n},{n}.5") for i in range(10) for n in range(5)]
    listing = spark.createDataFrame(files, "file_id long, path string, header string, arrived_at timestamp, byte_size long")
    return listing, spark.createDataFrame(lines + lines[:7] + [(1, 9, "")], "file_id long, line_no long, line string")


def test_lines_of_a_batch_are_shuffled_once(spark):
    listing, rows = _landed(spark)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with a long listing
    try:
        due = landing.candidate_files(listing)
        records = landing.batch_records(rows, due, 9)
        parsed = landing.parse_records(landing.for_every_task(due, 9), records)
        plan = parsed._jdf.queryExecution().sparkPlan().toString()
        assert "SortMergeJoin" not in plan
        found = {(r.file_id, r.line_no): (r.restaurant_names, r.first_name, r.food_cost) for r in parsed.collect()}
        assert parsed.count() == len(found) == 45
        assert found[3, 2] == ("inn 3", "Ann 2", "2.5")
        many = landing.batch_records(rows, due, landing.MOST_FILES_SENT + 1)  # too many to send: a plain join
        assert sorted(map(str, many.collect())) == sorted(map(str, records.collect()))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_lines_with_and_without_quotes_give_the_same_fields(spark):
    lines = ["a,b", "", ",", "a,,b,", '"a,b",c', '"a""b",', 'a"b,c', None]
    rows = spark.createDataFrame([(x,) for x in lines], "line string")
    found = rows.select(F.when(is_well_quoted("line"), field_values("line"))).collect()
    assert [r[0] for r in found] == [["a", "b"], [None], [None, None], ["a", None, "b", None], ["a,b", "c"], ['a"b', None], None, None]


def test_pairs_keep_their_hashed_ids(spark):
    fact = spark.createDataFrame([("t1", "inn", "ann", "soup"), ("t2", "inn", "ann", "stew")], "transaction_id string, r string, c string, f string").select(
        "transaction_id", F.md5("r").alias("restaurant_id"), F.md5("c").alias("customer_id"), F.md5("f").alias("food_id"),
        F.lit("1.50").cast("decimal(18,2)").alias("food_cost"))
    pairs = summaries.reduce_fact(fact)
    both = {(r.restaurant_id, r.customer_id, r.food_id): r.orders for r in summaries.merge_reduced(pairs, pairs).collect()}
    ids = fact.orderBy("transaction_id").collect()
    assert both == {(ids[0].restaurant_id, ids[0].customer_id, None): 4, (ids[0].restaurant_id, None, ids[0].food_id): 2,
                    (ids[0].restaurant_id, None, ids[1].food_id): 2}


def test_visits_follow_from_those_of_each_customer(spark):
    per_customer = spark.createDataFrame([("inn", "Ann", 2), ("inn", "Bo", 1), ("inn", None, 4), (None, "Ann", 3)], "restaurant_name string, first_name string, visit_count long")
    found = {r.restaurant_name: (r.unique_visitors_count, r.visitors_count) for r in summaries.visits_of_customers(per_customer).collect()}
    assert found == {"inn": (2, 7), None: (1, 3)}
