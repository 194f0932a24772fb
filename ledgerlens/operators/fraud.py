"""Fraud flags: 3-sigma outliers, odd-hour purchases, rapid-fire debits,
burst clusters, and the combined fraud view with its summaries.

Statistics are per account over its debits (amount < 0): the mean and the
population standard deviation, the row itself included. A debit's gap is the
whole minutes (truncated) since the account's previous debit, debits ordered
by date (undated first), transaction_id, loaded_at. Every feed row counts as
given, exact repeats and corrections included.

No step orders all rows of an account: gaps are taken within a day, where the
last debits of the day before are repeated.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.functions.rules import epoch_seconds, income_tier, month_label, norm_enum, ratio_half_up
from ledgerlens.operators import split as S
from ledgerlens.sources.tables import bank_tables

OUTLIER = "Outlier amount"
ODD_HOUR = "Odd hour"
RAPID_FIRE = "Rapid-fire burst"
FLAG_PREFIX = "FLAGGED: "

FLAG_COLUMNS = ["transaction_id", "account_id", "transaction_date", "amount", "transaction_type", "fraud_flag"]

ORDER = ["transaction_date", "transaction_id", "loaded_at"]


def _is_debit():
    return F.col("amount") < 0


def _is_odd_hour_purchase():
    return (norm_enum("transaction_type") == "purchase") & F.hour("transaction_date").between(1, 4)


def debit_moments(rows: DataFrame) -> DataFrame:
    """Per non-NULL account with debits, in cents: their number ``_n``, their sum ``_sum``, and ``_spread``,
    the square of their number times the standard deviation.

    These are whole numbers, which add up alike in any order. ``_about`` is the spread as a rounded
    number, for accounts whose spread has more than the 38 digits of a decimal.
    """
    sums = rows.where(F.col("account_id").isNotNull() & _is_debit()).groupBy("account_id").agg(
        F.count(F.lit(1)).cast("decimal(18,0)").alias("_n"), F.sum(_cents()).alias("_sum"),
        F.sum((_cents() * _cents()).cast("decimal(24,0)")).alias("_squares"))
    rounded = F.col("_n").cast("double") * F.col("_squares").cast("double") - F.pow(F.col("_sum").cast("double"), 2)
    exact = F.try_subtract(F.try_multiply("_n", "_squares"), F.try_multiply("_sum", "_sum"))
    return sums.select("account_id", "_n", "_sum", exact.alias("_spread"), rounded.alias("_about"))


def _cents() -> Column:
    return (F.col("amount") * 100).cast("decimal(12,0)")


def _is_outlier(sigmas: int = 3) -> Column:
    """Strictly more than ``sigmas`` standard deviations from the mean. Both sides are multiplied by the
    number of debits and squared, so whole numbers are compared and a distance equal to the bound is none."""
    distance, factor = F.col("_n") * _cents() - F.col("_sum"), sigmas * sigmas
    return F.coalesce(F.try_multiply(distance, distance) > F.try_multiply("_spread", F.lit(factor)),
                      F.pow(distance.cast("double"), 2) > F.col("_about") * factor)


def _counted(rows: DataFrame) -> DataFrame:
    """Distinct rows with their number, ``_k``. Copies are counted before any shuffle, so none are ever ordered."""
    return rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("_k"))


def _with_gaps(counted: DataFrame, minutes: int) -> DataFrame:
    """``counted`` rows with ``_gaps``: for debits, the whole minutes since the account's previous debit
    and how many of the copies have that gap. Gaps of more than ``minutes`` may be missing or too long.

    Rows are put in order within a day, into which debits that are near enough to its start are copied.
    The first copy of a row follows another row, the others follow it at gap 0; undated debits have no
    gap, so they may lie in any day.
    """
    at, reach = epoch_seconds("transaction_date"), 60 * (minutes + 1)
    width = max(S.DAY_SECONDS, reach)

    def day(seconds: Column) -> Column:
        return F.floor(seconds / width).cast("long")

    others = [c for c in counted.columns if c not in ("account_id", "transaction_date", "transaction_id", "loaded_at", "_k")]
    until = F.when(_is_debit(), day(at + reach)).otherwise(day(at))
    own = F.coalesce(day(at), "transaction_id", F.lit(0))
    near = counted.withColumn("_day", F.explode(F.sequence(own, F.coalesce(until, own))))
    before = Window.partitionBy("account_id", "_day").orderBy("transaction_date", "transaction_id", "loaded_at", *others) \
        .rowsBetween(Window.unboundedPreceding, -1)
    previous = F.last(F.when(_is_debit(), F.col("transaction_date")), ignorenulls=True).over(before)
    rows = near.withColumn("_prev", previous).where(F.col("_day") == own)

    def gap(length: Column, copies: Column) -> Column:
        return F.struct(length.cast("long").alias("minutes"), copies.cast("long").alias("copies"))

    gaps = F.array(gap(F.timestamp_diff("MINUTE", F.col("_prev"), F.col("transaction_date")), F.lit(1)),
                   gap(F.when(F.col("transaction_date").isNotNull(), 0), F.col("_k") - 1))
    return rows.withColumn("_gaps", F.when(_is_debit(), gaps)).drop("_day", "_prev")


def flagged(txns: DataFrame, debits_only: bool = False, minutes: int = 15) -> DataFrame:
    """Combined view with loaded_at kept (for ordering by callers). The summaries below take it as ``flags``,
    so that it can be written once for all of them."""
    rows = txns.where(F.col("account_id").isNotNull()).select(*FLAG_COLUMNS[:-1], "loaded_at")
    outlier = _is_debit() & _is_outlier() if debits_only else _is_outlier()
    by_row = F.when(outlier, OUTLIER).when(_is_odd_hour_purchase(), ODD_HOUR)
    rapid = F.aggregate("_gaps", F.lit(0).cast("long"), lambda n, g: n + F.when(g["minutes"] <= minutes, g["copies"]).otherwise(0))
    labelled = _with_gaps(_counted(rows), minutes).join(debit_moments(rows).hint("shuffle_hash"), "account_id").select(
        *FLAG_COLUMNS[:-1], "loaded_at", F.coalesce(by_row, F.lit(RAPID_FIRE)).alias("fraud_flag"),
        F.when(by_row.isNotNull(), F.col("_k")).otherwise(F.coalesce(rapid, F.lit(0))).alias("_k"))
    return S.repeat_rows(labelled, "_k")


def fraud_flags(txns: DataFrame, debits_only: bool = False) -> DataFrame:
    """The combined fraud view: one label per flagged row, first match wins:
    outlier amount, odd hour, rapid-fire burst.

    Candidates are all rows (debits and credits) of non-NULL accounts with
    at least one debit; credits are tested against the debit statistics
    unless ``debits_only`` limits the outlier test to debits.
    """
    return flagged(txns, debits_only).drop("loaded_at")


def latest_fraud_flags(txns: DataFrame, n: int = 100, flags: DataFrame | None = None) -> DataFrame:
    """The ``n`` most recent rows of the combined view (a top-k report)."""
    return ((flagged(txns) if flags is None else flags)
            .orderBy(F.col("transaction_date").desc_nulls_last(), "transaction_id", "loaded_at")
            .limit(n).drop("loaded_at"))


def amount_outliers(txns: DataFrame, sigmas: int = 3, sort: bool = True) -> DataFrame:
    """Debits strictly more than ``sigmas`` population standard deviations from
    their account's mean debit (the row is in its own statistics)."""
    debits = (txns.where(F.col("account_id").isNotNull() & _is_debit())
              .select("transaction_id", "account_id", "transaction_date", "amount"))
    means = debits.groupBy("account_id").agg(F.avg("amount").alias("avg_amount"))
    spread = F.greatest(F.coalesce(F.col("_spread").cast("double"), "_about"), F.lit(0.0))
    stats = debit_moments(debits).join(means, "account_id").withColumn(
        "stddev_amount", F.sqrt(spread) / F.col("_n").cast("double") / 100)
    out = (debits.join(stats, "account_id").where(_is_outlier(sigmas))
           .select("transaction_id", "account_id", "transaction_date", "amount", "avg_amount",
                   "stddev_amount", F.lit(FLAG_PREFIX + OUTLIER).alias("fraud_flag")))
    return out.orderBy(F.abs(F.col("amount")).desc()) if sort else out


def odd_hour_purchases(txns: DataFrame, sort: bool = True) -> DataFrame:
    """Purchases (of either sign, any account) from 01:00:00 to 04:59:59."""
    out = (txns.where(_is_odd_hour_purchase())
           .select("transaction_id", "account_id", "transaction_date",
                   F.hour("transaction_date").alias("txn_hour"), "amount", "transaction_type",
                   F.lit(FLAG_PREFIX + ODD_HOUR).alias("fraud_flag")))
    return out.orderBy("transaction_date") if sort else out


def rapid_fire_debits(txns: DataFrame, max_minutes: int = 15, sort: bool = True) -> DataFrame:
    """Debits at most ``max_minutes`` whole minutes after the account's previous
    debit (NULL account is one account; the first debit of a run is not
    flagged)."""
    debits = (txns.where(_is_debit())
              .select("transaction_id", "account_id", "transaction_date", "amount", "loaded_at"))
    found = _with_gaps(_counted(debits), max_minutes).withColumn("_gap", F.explode("_gaps")).where(F.col("_gap.minutes") <= max_minutes)
    out = S.repeat_rows(found.select("transaction_id", "account_id", "transaction_date", "amount",
                                     F.col("_gap.minutes").alias("minutes_since_last"), F.col("_gap.copies").alias("_k")), "_k")
    out = out.withColumn("fraud_flag", F.lit(FLAG_PREFIX + RAPID_FIRE))
    return out.orderBy(F.col("account_id").asc_nulls_first(), "transaction_date") if sort else out


def burst_clusters(txns: DataFrame, min_count: int = 3, minutes: int = 15, days: DataFrame | None = None) -> DataFrame:
    """Debits inside some closed span of ``minutes`` holding at least
    ``min_count`` debits of their account (repeats count). ``days`` limits the
    result to some days of some accounts (see ``split.members_of_dense_spans``)."""
    debits = (txns.where(_is_debit() & F.col("account_id").isNotNull()
                         & F.col("transaction_date").isNotNull())
              .select("transaction_id", "account_id", "transaction_date", "amount"))
    return S.members_of_dense_spans(debits, "account_id", "transaction_date", min_count,
                                    minutes * 60, days)


def fraud_flag_monthly_summary(txns: DataFrame, flags: DataFrame | None = None, **kw) -> DataFrame:
    """Monthly counts, accounts and absolute amounts of flagged rows per label."""
    return ((fraud_flags(txns, **kw) if flags is None else flags)
            .groupBy(month_label().alias("month"), "fraud_flag")
            .agg(F.count(F.lit(1)).alias("flagged_rows"),
                 F.count_distinct("account_id").alias("flagged_accounts"),
                 F.coalesce(F.sum(F.abs("amount")), F.lit(0)).cast("decimal(22,2)").alias("flagged_amount")))


def fraud_flags_by_segment(txns: DataFrame, accounts: DataFrame, customers: DataFrame, flags: DataFrame | None = None, **kw) -> DataFrame:
    """Flagged rows and distinct flagged customers per region, income tier and label.

    Flags are first counted per (account, label), so the joins to accounts
    and customers move a few rows per account.
    """
    per_account = ((fraud_flags(txns, **kw) if flags is None else flags).groupBy("account_id", "fraud_flag")
                   .agg(F.count(F.lit(1)).alias("_rows")))
    tiers = customers.select("customer_id", "region", income_tier().alias("income_tier"))
    return (per_account.join(accounts.select("account_id", "customer_id"), "account_id")
            .join(tiers, "customer_id")
            .groupBy("region", "income_tier", "fraud_flag")
            .agg(F.sum("_rows").alias("flagged_rows"),
                 F.count_distinct("customer_id").alias("flagged_customers")))


def fraud_rule_recall(planted: DataFrame) -> DataFrame:
    """The share of planted anomalies of each kind that each fraud rule returns.

    ``planted`` is a feed without repeated ids whose ``planted_kind`` names the
    anomalies. All its rows count in the accounts' statistics, gaps and
    clusters; rows without a kind are not reported.
    """
    feed = planted.drop("planted_kind").withColumn("loaded_at", F.lit(0).cast("timestamp"))
    rules = {"amount_outliers": amount_outliers(feed, sort=False), "odd_hour_purchases": odd_hour_purchases(feed, sort=False),
             "rapid_fire_debits": rapid_fire_debits(feed, sort=False), "burst_clusters": burst_clusters(feed),
             "fraud_flags": fraud_flags(feed)}
    caught = reduce(DataFrame.unionByName, [df.select("transaction_id", F.lit(rule).alias("rule")) for rule, df in rules.items()])
    known = planted.where(F.col("planted_kind").isNotNull()).select("transaction_id", "planted_kind")
    hits = known.join(caught, "transaction_id").groupBy("planted_kind", "rule").agg(F.count(F.lit(1)).alias("_hits"))
    return (known.groupBy("planted_kind").agg(F.count(F.lit(1)).alias("planted_rows"))
            .withColumn("rule", F.explode(F.array(*map(F.lit, rules))))
            .join(hits, ["planted_kind", "rule"], "left")
            .withColumn("caught_rows", F.coalesce("_hits", F.lit(0).cast("long")))
            .select("planted_kind", "rule", "planted_rows", "caught_rows",
                    ratio_half_up("caught_rows", "planted_rows", 2, factor=100).cast("decimal(5,2)").alias("recall_pct")))


def fraud_rule_recall_job(spark: SparkSession, base: str) -> DataFrame:
    return fraud_rule_recall(bank_tables(spark, base).planted_txns)


def fraud_flags_job(spark: SparkSession, base: str) -> DataFrame:
    return fraud_flags(bank_tables(spark, base).txns)


def fraud_flags_debits_only_job(spark: SparkSession, base: str) -> DataFrame:
    return fraud_flags(bank_tables(spark, base).txns, debits_only=True)


def latest_fraud_flags_job(spark: SparkSession, base: str) -> DataFrame:
    return latest_fraud_flags(bank_tables(spark, base).txns, 100)


def amount_outliers_job(spark: SparkSession, base: str) -> DataFrame:
    return amount_outliers(bank_tables(spark, base).txns)


def odd_hour_purchases_job(spark: SparkSession, base: str) -> DataFrame:
    return odd_hour_purchases(bank_tables(spark, base).txns)


def rapid_fire_debits_job(spark: SparkSession, base: str) -> DataFrame:
    return rapid_fire_debits(bank_tables(spark, base).txns)


def burst_clusters_job(spark: SparkSession, base: str) -> DataFrame:
    return burst_clusters(bank_tables(spark, base).txns)


def fraud_flag_monthly_summary_job(spark: SparkSession, base: str) -> DataFrame:
    return fraud_flag_monthly_summary(bank_tables(spark, base).txns)


def fraud_flags_by_segment_job(spark: SparkSession, base: str) -> DataFrame:
    t = bank_tables(spark, base)
    return fraud_flags_by_segment(t.txns, t.accounts, t.customers)
