"""CSV drop loads: typed rows per table kind and the reject quarantine.

Each load writes its accepted rows as a table and its rejected lines to the
quarantine, and returns the accepted rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ledgerlens.plans.store import write_table
from ledgerlens.session import job_dir
from ledgerlens.sources import csv_drops as C
from ledgerlens.sources.tables import read_table


def load_csv(spark: SparkSession, csv_drops: DataFrame, kind: str) -> DataFrame:
    """Parse one kind of drop file once and write it once, split by outcome:
    ``outcome=accepted`` holds the typed rows, ``outcome=rejected`` is the
    quarantine of bad lines with their reason. Returns the typed rows."""
    layout = C.LAYOUTS[kind]
    parsed = C.parse_layout(csv_drops, layout)
    if kind == "transactions":
        parsed = parsed.withColumn("loaded_at", F.col("received_at"))
    outcome = F.when(F.col("reason").isNull(), "accepted").otherwise("rejected")
    path = job_dir(spark, f"load_{kind}")
    parsed.withColumn("outcome", outcome).write.partitionBy("outcome").parquet(path)
    typed = ["file_name", "line_no", *layout.names] + (["loaded_at"] if kind == "transactions" else [])
    written = spark.read.schema(StructType([*parsed.schema, StructField("outcome", StringType())])).parquet(path)
    return written.where(F.col("outcome") == "accepted").select(*typed)


def quarantine(spark: SparkSession, loaded_path: str) -> DataFrame:
    """The rejected lines of a load written by ``load_csv``."""
    return (spark.read.parquet(loaded_path).where(F.col("outcome") == "rejected")
            .select("file_name", "line_no", "line", "reason"))


def csv_rejects(spark: SparkSession, csv_drops: DataFrame) -> DataFrame:
    """All rejected lines, written to the quarantine table."""
    return write_table(spark, C.rejects(csv_drops), "quarantine")


def load_customers_csv_job(spark: SparkSession, base: str) -> DataFrame:
    return load_csv(spark, read_table(spark, base, "csv_drops"), "customers")


def load_accounts_csv_job(spark: SparkSession, base: str) -> DataFrame:
    return load_csv(spark, read_table(spark, base, "csv_drops"), "accounts")


def load_txns_csv_job(spark: SparkSession, base: str) -> DataFrame:
    return load_csv(spark, read_table(spark, base, "csv_drops"), "transactions")


def load_loans_csv_job(spark: SparkSession, base: str) -> DataFrame:
    return load_csv(spark, read_table(spark, base, "csv_drops"), "loans")


def csv_rejects_job(spark: SparkSession, base: str) -> DataFrame:
    return csv_rejects(spark, read_table(spark, base, "csv_drops"))


def export_txns_csv(spark: SparkSession, txns: DataFrame, path: str) -> DataFrame:
    """Write the feed (without loaded_at) as headed CSV and return its lines."""
    from ledgerlens.sources.csv_files import read_lines, write_csv
    write_csv(txns.drop("loaded_at"), path)
    return read_lines(spark, path)


def export_txns_csv_job(spark: SparkSession, base: str) -> DataFrame:
    return export_txns_csv(spark, read_table(spark, base, "txns"), job_dir(spark, "export_txns_csv"))
