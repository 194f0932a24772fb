"""Tables built from loaded data: transactions with their context, and what a load changed."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

from ledgerlens.functions.rules import income_tier, norm_enum
from ledgerlens.operators.versions import latest_txn_versions, upsert_accounts
from ledgerlens.plans import ingest as I
from ledgerlens.plans.jobs import customer_history_job, ingest_txn_drops_job
from ledgerlens.plans.store import write_table
from ledgerlens.session import state_dir
from ledgerlens.sources.tables import bank_tables


def micros(ts: str) -> Column:
    """Microseconds of a wall-clock timestamp since 1970, read as UTC."""
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col(ts))


def transaction_facts(txns: DataFrame, accounts: DataFrame, history: DataFrame) -> DataFrame:
    """Every transaction with its account and the owner's region and income tier at that time.

    ``history`` holds the customers' versions with their periods; the first one also counts for all time
    before it. Unknown accounts and owners leave NULLs, and texts are trimmed and in lower case.
    """
    at = F.col("_at")
    known = history.select(
        F.col("customer_id").alias("_customer"), F.col("version").alias("customer_version"), norm_enum("region").alias("region"),
        income_tier().alias("income_tier"), F.when(F.col("version") > 1, F.unix_micros("valid_from")).alias("_from"),
        F.unix_micros("valid_to").alias("_to"))
    rows = txns.join(accounts.select("account_id", "customer_id", "account_type"), "account_id", "left").withColumn("_at", micros("transaction_date"))
    held = (F.col("customer_id") == F.col("_customer")) & at.isNotNull() \
        & (F.col("_from").isNull() | (F.col("_from") <= at)) & (F.col("_to").isNull() | (at < F.col("_to")))
    return rows.join(known, held, "left").select(
        "transaction_id", "account_id", "customer_id", norm_enum("account_type").alias("account_type"), "transaction_date", "amount",
        norm_enum("merchant_category").alias("merchant_category"), norm_enum("transaction_type").alias("transaction_type"),
        "customer_version", "region", "income_tier")


def changes(name: str, before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """One row per added row, and per value that differs between two states of a table with unique keys.

    ``after`` need not hold rows that are the same in both. Only the rows of ``before`` whose key is in
    ``after`` are put in order and compared; a task keeps these keys in memory to pick them.
    """
    columns = [f for f in after.schema.fields if f.name not in (key, "loaded_at")]
    before = before.join(after.select(key).hint("shuffle_hash"), key, "left_semi")

    def text(side: str, field) -> Column:
        value = F.col(f"{side}.{field.name}")
        return (F.date_format(value, "yyyy-MM-dd HH:mm:ss") if isinstance(field.dataType, TimestampNTZType) else value).cast("string")

    old, new = (df.select(F.col(key).alias("row_key"), F.struct(*[f.name for f in columns]).alias(side))
                for df, side in ((before.dropDuplicates(), "_old"), (after, "_new")))
    differing = F.filter(F.array(*[F.struct(
        F.lit(f.name).alias("column_name"), text("_old", f).alias("old_value"), text("_new", f).alias("new_value"),
        F.col(f"_old.{f.name}").eqNullSafe(F.col(f"_new.{f.name}")).alias("same")) for f in columns]), lambda c: ~c["same"])
    added = F.array(F.struct(*[F.lit(None).cast("string").alias(c) for c in ("column_name", "old_value", "new_value")], F.lit(False).alias("same")))
    rows = new.join(old, "row_key", "left").withColumn("change", F.when(F.col("_old").isNull(), "added").otherwise("changed"))
    return rows.withColumn("_c", F.explode(F.when(F.col("_old").isNull(), added).otherwise(differing))) \
        .select(F.lit(name).alias("table_name"), "row_key", "change", "_c.column_name", "_c.old_value", "_c.new_value")


def transaction_facts_job(spark: SparkSession, base: str) -> DataFrame:
    t = bank_tables(spark, base)
    facts = transaction_facts(ingest_txn_drops_job(spark, base), upsert_accounts(t.accounts, t.csv_drops), customer_history_job(spark, base))
    return write_table(spark, facts, "transaction_facts")


def load_change_log_job(spark: SparkSession, base: str) -> DataFrame:
    """What the CSV drops changed in the four tables, written as a table."""
    t = bank_tables(spark, base)
    before = {"customers": t.customers, "accounts": t.accounts, "txns": t.txns, "loans": t.loans}
    state = I.ingest(spark, state_dir(spark, "load_bank_csv", base), before, t.csv_drops, tuple(I.TARGETS))
    before["txns"] = latest_txn_versions(t.txns)
    log = [changes(k, before[target.table], I.current_rows(I.from_drops(state[k]), k), target.key) for k, target in I.TARGETS.items()]
    return write_table(spark, reduce(DataFrame.unionByName, log), "load_change_log")
