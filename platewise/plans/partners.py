"""Partners' CSV exports as a raw table and as clean sales.

Partners write their files each in its own dialect.  A file loads if its first
record names the four sale columns under some delimiter; the others are set aside
whole.  Tables below the root folder:

* ``partner_raw``: every record of the loaded files, extra columns included;
* ``partner_sales``: cleaned sales of the files without bad records;
* ``partner_files``: each file once, with the reason if it was set aside.

Each load writes its own partition, and its files' log rows last.  Readers follow
the log, so a load that stopped half-way is not seen and its files load again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platewise.functions.csv import BOM, COST_PATTERN, field_values, is_well_quoted
from platewise.functions.text import RAW_COST, round_cents, trim_spaces
from platewise.operators.clean import NAME_COLUMNS
from platewise.session import apply_runtime_conf, new_work_dir
from platewise.sources.landing import SALE_COLUMNS
from platewise.sources.records import join_records, quote_count

DELIMITERS = [",", ";", "|", "\t"]

RAW = ("file_id bigint, record_no bigint, restaurant_names string, food_names string, first_name string, food_cost string, "
       "extra_names array<string>, extra_values array<string>, flaw string, load_id string")
SALES = ("file_id bigint, record_no bigint, restaurant_name string, food_name string, first_name string, "
         "food_cost decimal(18,2), load_id string")
FILES = "file_id bigint, records bigint, raw_reason string, sales_reason string, load_id string"

NO_HEADER = "the first record does not name the sale columns once each"


def _columns(schema: str) -> list[str]:
    return [field.split()[0] for field in schema.split(", ")[:-1]]


def _by_delimiter(make) -> F.Column:
    """``make(delimiter)`` for the row's own delimiter."""
    return F.coalesce(*[F.when(F.col("delimiter") == F.lit(d), make(d)) for d in DELIMITERS])


def headers(records: DataFrame) -> DataFrame:
    """Each file's delimiter and column names; both null if no delimiter fits its first record."""
    first = records.where("record_no = 0").select("file_id", F.regexp_replace("record", f"^{BOM}", "").alias("record"))

    def fitting(delimiter: str) -> F.Column:
        names = field_values("record", delimiter)
        fits = (is_well_quoted("record", delimiter) & (F.size(F.array_distinct(names)) == F.size(names))
                & (F.size(F.array_intersect(names, F.array(*map(F.lit, SALE_COLUMNS)))) == len(SALE_COLUMNS)))
        return F.when(fits, F.struct(F.lit(delimiter).alias("delimiter"), names.alias("names")))

    return first.select("file_id", F.coalesce(*map(fitting, DELIMITERS)).alias("found")).select("file_id", "found.*")


def raw_records(records: DataFrame, found: DataFrame) -> DataFrame:
    """Fields of every record after the header, taken by the file's own column names.

    A field that a record lacks is null, and one beyond the header is left out;
    ``flaw`` then says so.  A quote left open counts as closed at the end.
    """
    closed = F.when(quote_count("record") % 2 == 1, F.concat("record", F.lit('"'))).otherwise(F.col("record"))
    body = (records.where("record_no > 0").join(found.where("delimiter is not null"), "file_id")
            .withColumn("whole", F.col("record").eqNullSafe(closed)).withColumn("record", closed))
    quoted = _by_delimiter(lambda d: is_well_quoted("record", d))
    body = body.withColumn("quoted", quoted).withColumn("values", F.when(F.col("quoted"), _by_delimiter(lambda d: field_values("record", d))))
    value = lambda name: F.get("values", F.array_position("names", F.lit(name)).cast("int") - 1)
    extra = F.filter(F.sequence(F.lit(1), F.size("names")), lambda i: ~F.get("names", i - 1).isin(SALE_COLUMNS) | F.get("names", i - 1).isNull())
    cost = value("food_cost")
    flaw = (F.when(~F.col("whole") | ~F.col("quoted"), "broken quoting")
            .when(F.size("values") != F.size("names"), "a field count unlike the header's")
            .when((cost != "") & (~cost.rlike(COST_PATTERN) | cost.try_cast(RAW_COST).isNull()), "a cost that is no plain number"))
    return body.select("file_id", "record_no", *[value(c).alias(c) for c in SALE_COLUMNS],
                       F.transform(extra, lambda i: F.get("names", i - 1)).alias("extra_names"),
                       F.transform(extra, lambda i: F.get("values", i - 1)).alias("extra_values"), flaw.alias("flaw"))


def clean_records(raw: DataFrame) -> DataFrame:
    """Raw records as staged sales: names trimmed, cost in cents, incomplete ones dropped."""
    names = [trim_spaces(old).alias(new) for old, new in NAME_COLUMNS.items()]
    sales = raw.select("file_id", "record_no", *names, round_cents(F.col("food_cost").try_cast(RAW_COST)).alias("food_cost"))
    return sales.dropna()


class PartnerExports:
    """The partner tables below ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        apply_runtime_conf(spark)
        self.spark, self.root = spark, root.rstrip("/")

    def _append(self, rows: DataFrame, name: str, load_id: str) -> None:
        rows.withColumn("load_id", F.lit(load_id)).write.mode("append").partitionBy("load_id").parquet(f"{self.root}/{name}")

    def _read(self, name: str, schema: str) -> DataFrame:
        try:
            return self.spark.read.schema(schema).parquet(f"{self.root}/{name}")
        except Exception as exc:
            if "PATH_NOT_FOUND" in str(exc):
                return self.spark.createDataFrame([], schema)
            raise

    def files(self) -> DataFrame:
        return self._read("partner_files", FILES)

    def _finished(self, name: str, schema: str) -> DataFrame:
        done = self.files().select("file_id", "load_id")
        return self._read(name, schema).join(done, ["file_id", "load_id"], "left_semi").select(*_columns(schema))

    def raw(self) -> DataFrame:
        """Every record of the files that loaded."""
        return self._finished("partner_raw", RAW).drop("flaw")

    def sales(self) -> DataFrame:
        """Clean sales of the files without a bad record."""
        return self._finished("partner_sales", SALES)

    def set_aside(self) -> DataFrame:
        """Files kept out of the raw table or of the sales, with the reason for each."""
        return self.files().where("sales_reason is not null").select("file_id", "raw_reason", "sales_reason")

    def load(self, lines: DataFrame) -> None:
        """Load the files among ``lines`` (file_id, line_no, line) that no earlier load finished."""
        load_id = uuid.uuid4().hex
        due = lines.join(self.files().select("file_id"), "file_id", "left_anti")
        joined = new_work_dir(self.spark, "partner-records")
        join_records(due).write.mode("append").parquet(joined)
        records = self.spark.read.parquet(joined)
        found = headers(records)
        self._append(raw_records(records, found), "partner_raw", load_id)
        raw = self._read("partner_raw", RAW).where(F.col("load_id") == load_id)
        verdicts = raw.groupBy("file_id").agg(F.count("*").alias("records"), F.min(F.struct(F.col("flaw").isNull(), "record_no", "flaw")).alias("worst"))
        files = (found.select("file_id", F.when(F.col("delimiter").isNull(), NO_HEADER).alias("raw_reason"))
                 .join(verdicts, "file_id", "left")
                 .select("file_id", F.coalesce("records", F.lit(0)).cast("long").alias("records"), "raw_reason",
                         F.coalesce("raw_reason", F.concat(F.lit("record "), F.col("worst.record_no"), F.lit(": "), F.col("worst.flaw"))).alias("sales_reason")))
        good = raw.join(files.where("sales_reason is null"), "file_id", "left_semi")
        self._append(clean_records(good), "partner_sales", load_id)
        self._append(files, "partner_files", load_id)
