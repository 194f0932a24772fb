"""Streaming versions of the feed jobs (Structured Streaming).

The transaction feed is read as a file stream; rows arrive in loaded_at
order and may be up to 45 days late relative to their transaction_date.
Every query is checkpointed, so a stop and restart neither loses nor
repeats rows, and writes its results to a table as they change:

* odd-hour alerts are judged row by row and go to an exactly-once file sink;
* balances and monthly cash flow are streaming aggregations (state kept per
  account or month) whose updated rows go to a change log;
* the ingest upserts the newest version per transaction_id into a table;
* rapid-fire alerts and burst clusters depend on nearby rows of the same
  account, possibly late ones: each micro-batch appends its rows to a
  history log and recomputes what its new rows can affect: for alerts each
  touched account from the earliest such time on, for clusters single days;
* the combined fraud view depends on account-wide statistics, so each
  micro-batch recomputes the accounts it touched over their history. All
  recomputation uses the batch operators (sliced, so a busy account stays
  parallel). Where rows are joined to one value per account, a task keeps
  these values in memory and never sorts the rows of a busy account.

After all rows have arrived, each query's table equals its batch query.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.functions.rules import epoch_seconds
from ledgerlens.operators import fraud
from ledgerlens.operators import split as S
from ledgerlens.sources.tables import TXNS
from ledgerlens.streaming.current import current_txns, upsert_txns

TXN_DDL = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in TXNS.fields)


def txn_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The transaction feed as a stream from a folder (or glob) of Parquet files."""
    reader = spark.readStream.schema(TXNS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source)


def table_glob(base: str, name: str) -> str:
    """A glob naming one table file; the file stream source needs a folder or
    a glob, not a plain file path."""
    return f"{base.rstrip('/')}/{name}.parque[t]"


def _run(query) -> None:
    query.awaitTermination()
    if query.exception():
        raise query.exception()


def _start(stream: DataFrame, root: str, mode: str, batch_fn: Callable[[DataFrame, int], None],
           available_now: bool = True):
    writer = (stream.writeStream.outputMode(mode).option("checkpointLocation", f"{root}/_checkpoint")
              .foreachBatch(batch_fn))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


# --------------------------------------------------------------------------- stateless alerts

def stream_odd_hour_flags(spark: SparkSession, source: str, root: str, **kw) -> DataFrame:
    """Alerts for purchases between 01:00 and 04:59, one per input row."""
    alerts = fraud.odd_hour_purchases(txn_stream(spark, source, **kw), sort=False)
    query = (alerts.writeStream.format("parquet").option("checkpointLocation", f"{root}/_checkpoint")
             .trigger(availableNow=True).start(f"{root}/alerts"))
    _run(query)
    return spark.read.parquet(f"{root}/alerts")


# --------------------------------------------------------------------------- aggregations


# --------------------------------------------------------------------------- ingest

def stream_txn_ingest(spark: SparkSession, source: str, root: str, **kw) -> DataFrame:
    """Current version of every transaction: a correction arriving later
    replaces the original, an exact repeat changes nothing."""
    def batch(df: DataFrame, batch_id: int) -> None:
        upsert_txns(df, root, batch_id)

    _run(_start(txn_stream(spark, source, **kw), root, "append", batch))
    return current_txns(spark, root)


# --------------------------------------------------------------------------- per-account recompute


def _superseded_cut(touched: DataFrame) -> DataFrame:
    """Per (account, batch): the earliest cut of any later batch of the same
    account, and whether a later batch recomputed the account from its
    start (a NULL cut)."""
    later = (Window.partitionBy("account_id").orderBy("batch_id")
             .rowsBetween(1, Window.unboundedFollowing))
    return touched.select(
        "account_id", "batch_id",
        F.min("cut").over(later).alias("_next_cut"),
        F.max(F.col("cut").isNull().cast("int")).over(later).alias("_next_full"))


def _debits(df: DataFrame) -> DataFrame:
    return df.where(F.col("amount") < 0)
