"""The transaction table that a stream keeps current, one row per transaction_id.

The table lies in parts by calendar month. A batch looks up which months hold
older versions of its transactions, merges these months and its own with the
new rows, and writes them as new files; all other months stay as they are.
Late rows and corrections are mostly recent, so a batch rewrites a few months.

Its last step is a small table that names the files of every month. Readers
start from the newest one, so they see each batch whole or not at all, and a
batch that is repeated after a failure starts from the table before it.
Files of earlier versions stay for readers that still use them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ledgerlens.functions.rules import month_label
from ledgerlens.operators.versions import latest_txn_versions
from ledgerlens.sources.tables import TXNS
from ledgerlens.streaming import changelog as L

STORED = StructType([*TXNS.fields, StructField("month", StringType())])


def month_versions(spark: SparkSession, root: str, upto: int | None = None) -> dict[str, str]:
    """For every month that has rows: the version of the table that holds them."""
    found = {n: folder for n, folder in L.finished(spark, f"{root}/months").items() if upto is None or n <= upto}
    return dict(map(tuple, spark.read.parquet(found[max(found)]).collect())) if found else {}


def read_months(spark: SparkSession, root: str, versions: dict[str, str]) -> DataFrame:
    if not versions:
        return spark.createDataFrame([], STORED)
    folders = [f"{root}/table/version={version}/month={month}" for month, version in versions.items()]
    return spark.read.schema(STORED).option("basePath", f"{root}/table").parquet(*folders).select(STORED.names)


def current_txns(spark: SparkSession, root: str) -> DataFrame:
    """The table as the last finished batch left it."""
    return read_months(spark, root, month_versions(spark, root)).drop("month")


def upsert_txns(rows: DataFrame, root: str, batch_id: int) -> None:
    """Merge a batch into the table: the newest version of each transaction stays."""
    spark = rows.sparkSession
    versions = month_versions(spark, root, batch_id - 1)
    month = F.coalesce(month_label("transaction_date"), F.lit("undated"))
    new = latest_txn_versions(rows).withColumn("month", month).persist()
    try:
        older = read_months(spark, root, versions).join(new.select("transaction_id"), "transaction_id", "left_semi")
        touched = {r.month for r in new.select("month").union(older.select("month")).distinct().collect()}
        merged = latest_txn_versions(
            read_months(spark, root, {m: v for m, v in versions.items() if m in touched}).unionByName(new))
        version = uuid.uuid4().hex
        folder = f"{root}/table/version={version}"
        merged.withColumn("month", month).write.partitionBy("month").parquet(folder)
    finally:
        new.unpersist()
    # A month whose rows have all moved to others has no files any more.
    filled = {r.month for r in spark.read.schema(STORED).parquet(folder).select("month").distinct().collect()}
    versions = {m: v for m, v in versions.items() if m not in touched} | {m: version for m in filled}
    L.write_batch(spark.createDataFrame(sorted(versions.items()), "month string, version string").coalesce(1),
                  root, "months", batch_id)
