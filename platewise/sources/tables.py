"""Read the landed tables of a data folder, projecting only the columns used.

Each table is one Parquet dataset ``<root>/<name>.parquet``.  The readers
select their columns right away so the scans read only those columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LANDING_FILE_COLUMNS = ["file_id", "path", "header", "arrived_at", "byte_size"]
LANDING_ROW_COLUMNS = ["file_id", "line_no", "line"]
MESSAGE_COLUMNS = ["partition_id", "msg_offset", "msg_key", "msg_value", "produced_at"]
PAYLOAD_COLUMNS = ["payload_id", "received_at", "payload"]
EXPORT_COLUMNS = ["file_id", "line_no", "line"]


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, columns: list[str] | None = None) -> DataFrame:
    df = spark.read.parquet(table_path(root, name))
    return df.select(*columns) if columns else df


def landing_files(spark: SparkSession, root: str) -> DataFrame:
    """The listing of the landing area: one row per delivered file."""
    return read_table(spark, root, "landing_files", LANDING_FILE_COLUMNS)


def landing_rows(spark: SparkSession, root: str) -> DataFrame:
    """Physical data lines of delivered files."""
    return read_table(spark, root, "landing_rows", LANDING_ROW_COLUMNS)


def sale_messages(spark: SparkSession, root: str) -> DataFrame:
    """Records read from the sales message log."""
    return read_table(spark, root, "sale_messages", MESSAGE_COLUMNS)


def order_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Received order-value maps."""
    return read_table(spark, root, "order_payloads", PAYLOAD_COLUMNS)


def export_lines(spark: SparkSession, root: str) -> DataFrame:
    """Physical lines of partners' export files."""
    return read_table(spark, root, "export_lines", EXPORT_COLUMNS)


def _missing(exc: Exception) -> bool:
    return any(sign in str(exc) for sign in ("PATH_NOT_FOUND", "does not exist", "UNABLE_TO_INFER_SCHEMA"))


def landing_source(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """The landing listing and lines of a folder.

    A folder holding the landed tables (``landing_files.parquet`` and
    ``landing_rows.parquet``) is read as tables; any other folder is read as
    a landing area of CSV files.
    """
    try:
        listing = landing_files(spark, root)
    except Exception as exc:
        if not _missing(exc):
            raise
        from platewise.sources.csv_files import read_landing_folder

        return read_landing_folder(spark, root)
    return listing, landing_rows(spark, root)
