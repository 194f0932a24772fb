"""Synthetic bank data as seeded Spark jobs.

Every random draw is a hash of (seed, stream name, row key) turned into a
uniform number, so the same parameters give the same rows however the data
is partitioned, and nothing is drawn on the Spark driver. Dense ids are numbered
in ranges (``split.row_numbers``) instead of a global window.

The generators follow the distributions of the bank's test data:
customers with region-dependent incomes, one to three accounts per customer,
typed and income-scaled transactions with daytime-weighted hours, planted
fraud-like anomalies, and loans whose default risk rises as income falls and
the interest rate rises.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.rules import MERCHANT_CATEGORIES
from ledgerlens.operators import split as S
from ledgerlens.plans.store import write_table

MASK52 = (1 << 52) - 1

# Region and its income factor.
REGION_FACTORS = {"North": 1.15, "South": 0.90, "East": 1.05, "West": 1.20, "Central": 0.95}

# Relative weight of each hour of the day (0-23) for ordinary transactions.
HOUR_WEIGHTS = [1, 1, 1, 1, 1, 2, 4, 6, 8, 9, 9, 9, 9, 9, 9, 9, 9, 8, 7, 6, 5, 3, 2, 1]

# Transaction types and their weights (percent).
TYPE_WEIGHTS = [("purchase", 55), ("transfer", 10), ("withdrawal", 10), ("payment", 15), ("deposit", 10)]

# Yearly income assumed where the owner's is not known: the mean of the generated incomes.
UNKNOWN_INCOME = 60_000.0

# Name parts for invented customer names.
FIRST_NAMES = ["Alva", "Bren", "Cato", "Dara", "Elio", "Fenna", "Galen", "Hale", "Ines", "Joren",
               "Kaia", "Lio", "Mira", "Nils", "Oona", "Pell", "Quin", "Rhea", "Sten", "Tova"]
LAST_NAMES = ["Ardent", "Brook", "Corran", "Dunmere", "Ellery", "Fallow", "Garrick", "Holt", "Isley",
              "Jarrow", "Kestrel", "Lindqvist", "Marlow", "Norcott", "Orwin", "Pryce", "Quarry",
              "Rowan", "Selwyn", "Thorne"]

SPAN_START = dt.datetime(2024, 1, 1)
SPAN_DAYS = 731  # 2024-01-01 .. 2025-12-31


def uniform(seed: int, stream: str, *keys: Column | str) -> Column:
    """A uniform number in [0, 1) determined by the seed, stream and keys."""
    h = F.xxhash64(F.lit(seed), F.lit(stream), *[F.col(k) if isinstance(k, str) else k for k in keys])
    return h.bitwiseAND(F.lit(MASK52)).cast("double") / float(1 << 52)


def _between(u: Column, lo, hi) -> Column:
    return F.lit(lo) + u * (F.lit(hi) - F.lit(lo))


def _cents(x: Column) -> Column:
    return F.round(x, 2).cast("decimal(12,2)")


def _normal(u1: Column, u2: Column) -> Column:
    """Standard normal from two uniforms (Box-Muller)."""
    return F.sqrt(-2.0 * F.log(1.0 - u1)) * F.cos(2 * math.pi * u2)


def _pick(u: Column, values: list) -> Column:
    return F.element_at(F.array(*[F.lit(v) for v in values]), (u * len(values)).cast("int") + 1)


# --------------------------------------------------------------------------- customers

def generate_customers(spark: SparkSession, n: int = 1500, seed: int = 42) -> DataFrame:
    """``n`` customers with ids 1..n, a uniform region, income
    Normal(60000, 20000) times the region's factor (at least 15000), a signup
    date in 2018-2023 and an invented name."""
    regions = list(REGION_FACTORS)
    ids = spark.range(1, n + 1).withColumnRenamed("id", "customer_id")
    region = _pick(uniform(seed, "region", "customer_id"), regions)
    factor = F.element_at(F.create_map(*[x for r in regions for x in (F.lit(r), F.lit(REGION_FACTORS[r]))]),
                          region)
    z = _normal(uniform(seed, "income1", "customer_id"), uniform(seed, "income2", "customer_id"))
    income = F.greatest(F.lit(15000.0), (F.lit(60000.0) + z * 20000.0) * factor)
    signup = F.date_add(F.lit(dt.date(2018, 1, 1)),
                        (uniform(seed, "signup", "customer_id") * 2191).cast("int"))
    name = F.concat_ws(" ", _pick(uniform(seed, "first", "customer_id"), FIRST_NAMES),
                       _pick(uniform(seed, "last", "customer_id"), LAST_NAMES))
    return (ids.withColumn("region", region)
            .select("customer_id", name.alias("full_name"), "region",
                    _cents(income).alias("income"), signup.alias("signup_date")))


# --------------------------------------------------------------------------- accounts

def generate_accounts(customers: DataFrame, seed: int = 42, p_savings: float = 0.70, p_credit: float = 0.45) -> DataFrame:
    """A checking account for every customer, a savings account with
    probability ``p_savings`` and a credit account with ``p_credit``.

    account_id is dense from 1, customer by customer (checking, savings,
    credit). A credit limit is max(500, income x U(0.05, 0.25)); opened_date
    is uniform from signup to 2024-06-01.
    """
    c = customers.select("customer_id", "income", "signup_date")
    slots = F.filter(F.array(
        F.lit(1),
        F.when(uniform(seed, "savings", "customer_id") < p_savings, F.lit(2)),
        F.when(uniform(seed, "credit", "customer_id") < p_credit, F.lit(3))), lambda x: x.isNotNull())
    rows = c.withColumn("slot", F.explode(slots))
    numbered = S.row_numbers(rows, ["customer_id", "slot"], "account_id")
    start = F.coalesce(F.col("signup_date"), F.lit(dt.date(2018, 1, 1)))
    days = F.greatest(F.datediff(F.lit(dt.date(2024, 6, 1)), start), F.lit(0))
    opened = F.date_add(start, (uniform(seed, "opened", "customer_id", "slot") * (days + 1)).cast("int"))
    limit = F.greatest(F.lit(500.0), F.col("income").cast("double")
                       * _between(uniform(seed, "limit", "customer_id"), 0.05, 0.25))
    return numbered.select(
        F.col("account_id").cast("long"), "customer_id",
        F.element_at(F.array(F.lit("checking"), F.lit("savings"), F.lit("credit")), F.col("slot")).alias(
            "account_type"),
        F.when(F.col("slot") == 3, _cents(limit)).alias("credit_limit"),
        opened.alias("opened_date"))


# --------------------------------------------------------------------------- transactions

def _weighted_hour(u: Column) -> Column:
    total = sum(HOUR_WEIGHTS)
    cum, run = [], 0
    for w in HOUR_WEIGHTS[:-1]:
        run += w
        cum.append(run)
    x = u * total
    return F.size(F.filter(F.array(*[F.lit(v) for v in cum]), lambda b: b <= x))


def _at(day: Column, seconds: Column) -> Column:
    base = F.lit(SPAN_START.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")
    return F.timestamp_add("SECOND", (day * 86400 + seconds).cast("long"), base)


def transaction_draws(accounts: DataFrame, customers: DataFrame, n: int, seed: int,
                      anomaly_rate: float = 0.025) -> DataFrame:
    """``n`` draws, each with its kind (0 ordinary, 1 oversized purchase,
    2 odd-hour purchase, 3 burst), expanded to one row per burst member, on
    an account picked uniformly. Owners that are unknown or have no income
    spend like one with ``UNKNOWN_INCOME``.

    A draw is an anomaly with probability ``anomaly_rate``; the three kinds
    take disjoint thirds of that probability, so at most one applies.
    """
    spark = accounts.sparkSession
    owners = (accounts.select("account_id", "customer_id")
              .join(customers.select("customer_id", "income"), "customer_id", "left")
              .select("account_id", F.coalesce(F.col("income").cast("double"), F.lit(UNKNOWN_INCOME)).alias("income")))
    # The numbered owners are written to the shared folder: the draws join
    # them, and the written copy keeps that plan from being re-derived.
    owners = write_table(spark, S.row_numbers(owners, ["account_id"], "_idx"), "generator_owners")
    n_accounts = owners.agg(F.count(F.lit(1))).scalar()
    draws = spark.range(1, n + 1).withColumnRenamed("id", "draw")
    u_kind = uniform(seed, "anomaly", "draw")
    kind = (F.when(u_kind < anomaly_rate, (u_kind / anomaly_rate * 3).cast("int") + 1)
            .otherwise(F.lit(0)))
    burst = (uniform(seed, "burst_size", "draw") * 3).cast("int") + 3
    draws = (draws.withColumn("kind", kind)
             .withColumn("_idx", (uniform(seed, "account", "draw") * n_accounts).cast("long") + 1)
             .withColumn("sub", F.explode(F.when(F.col("kind") == 3, F.sequence(F.lit(0), burst - 1))
                                          .otherwise(F.array(F.lit(0))))))
    return draws.join(owners.select("_idx", "account_id", "income"), "_idx").drop("_idx")


def generate_transactions(accounts: DataFrame, customers: DataFrame, n: int = 55000, seed: int = 42,
                          anomaly_rate: float = 0.025) -> DataFrame:
    """Exactly ``n`` transactions with ids 1..n over 2024-2025.

    Each draw picks an account uniformly and a type by weight; amounts scale
    with the owner's income
    (deposit +U(500, 1.1 I / 12), payment +U(50, I / 24), others
    -U(5, 150) x I / 60000). Hours follow ``HOUR_WEIGHTS``. A draw becomes
    an anomaly with probability ``anomaly_rate`` (see ``plant_anomalies``);
    bursts add rows, and the total is cut back to ``n``.
    """
    draws = transaction_draws(accounts, customers, n, seed, anomaly_rate)
    return plant_anomalies(draws, seed, n)


def typed_draws(draws: DataFrame, seed: int) -> DataFrame:
    """Date, amount, category and type of every draw row, by its kind:
    ordinary rows by type weights and hour weights; 1 an oversized purchase
    of -I x U(0.08, 0.25) at a uniform time; 2 a purchase of -U(200, 2000)
    in hours 1-4; 3 burst purchases of -U(100, 900), row i at base + i x a
    fresh 1-15 minutes."""
    def u(stream: str) -> Column:
        return uniform(seed, stream, "draw", "sub")

    income = F.col("income")
    day = (u("day") * SPAN_DAYS).cast("long")
    tod = (_weighted_hour(u("hour")) * 3600 + (u("minute") * 60).cast("int") * 60
           + (u("second") * 60).cast("int"))
    t_cut = [0.0]
    for _, w in TYPE_WEIGHTS:
        t_cut.append(t_cut[-1] + w / 100.0)
    ut = u("type")
    ttype = F.when(ut < t_cut[1], "purchase")
    for i, (name, _) in enumerate(TYPE_WEIGHTS[1:], start=1):
        ttype = ttype.when(ut < t_cut[i + 1], name)
    ttype = ttype.otherwise("deposit")
    ua = u("amount")
    ordinary_amount = (F.when(ttype == "deposit", F.lit(500.0) + ua * (income * 1.1 / 12 - 500.0))
                       .when(ttype == "payment", F.lit(50.0) + ua * (income / 24 - 50.0))
                       .otherwise(-_between(ua, 5.0, 150.0) * income / 60000.0))
    base_sec = (uniform(seed, "burst_base", "draw") * SPAN_DAYS * 86400).cast("long")
    gap_min = (u("gap") * 15).cast("int") + 1
    burst_ts = F.timestamp_add("SECOND", base_sec + F.col("sub") * gap_min * 60,
                               F.lit(SPAN_START.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz"))
    kind = F.col("kind")
    ts = (F.when(kind == 0, _at(day, tod))
          .when(kind == 1, _at(F.lit(0), (u("uniform_time") * SPAN_DAYS * 86400).cast("long")))
          .when(kind == 2, _at(day, ((u("odd_hour") * 4).cast("int") + 1) * 3600
                               + (u("minute") * 3600).cast("int")))
          .otherwise(burst_ts))
    amount = (F.when(kind == 0, ordinary_amount)
              .when(kind == 1, -income * _between(ua, 0.08, 0.25))
              .when(kind == 2, -_between(ua, 200.0, 2000.0))
              .otherwise(-_between(ua, 100.0, 900.0)))
    return draws.select("draw", "sub", "kind", "account_id", ts.alias("transaction_date"),
                        _cents(amount).alias("amount"),
                        _pick(u("category"), list(MERCHANT_CATEGORIES)).alias("merchant_category"),
                        F.when(kind == 0, ttype).otherwise("purchase").alias("transaction_type"))


def plant_anomalies(draws: DataFrame, seed: int, n: int) -> DataFrame:
    """Turn draws (see ``transaction_draws``) into transactions with the
    anomalies planted, numbered 1..n in (draw, row) order; the last burst is
    cut if it would pass ``n``."""
    typed = typed_draws(draws, seed)
    numbered = S.row_numbers(typed, ["draw", "sub"], "transaction_id")
    return (numbered.where(F.col("transaction_id") <= n)
            .select(F.col("transaction_id").cast("long"), "account_id", "transaction_date", "amount",
                    "merchant_category", "transaction_type"))


# --------------------------------------------------------------------------- loans

def generate_loans(customers: DataFrame, n: int = 350, seed: int = 42) -> DataFrame:
    """Loans 1..n for ``n`` distinct customers (all if fewer), those lowest
    by a seeded hash. Amount U(2000, 40000), rate U(4.5, 18.0), issued
    2023-01-01 to 2025-06-01, due after 360 x U{1..5} days. Defaulted with
    probability min(0.35, 0.05 x max(0.5, 1.5 - I / 80000) + 0.004 r);
    otherwise paid with probability 0.4 if issued before 2024-06-01, else
    current."""
    c = customers.select("customer_id", "income").withColumn(
        "_h", F.xxhash64(F.lit(seed), F.lit("loan_pick"), F.col("customer_id")).bitwiseAND(F.lit(MASK52)))
    picked = S.row_numbers(c.orderBy("_h", "customer_id").limit(n), ["_h", "customer_id"], "loan_id")
    def u(stream: str) -> Column:
        return uniform(seed, stream, "loan_id")

    rate = F.round(_between(u("rate"), 4.5, 18.0), 2)
    issue = F.date_add(F.lit(dt.date(2023, 1, 1)), (u("issue") * 883).cast("int"))
    due = F.date_add(issue, ((u("term") * 5).cast("int") + 1) * 360)
    p_default = F.least(F.lit(0.35), F.lit(0.05) * F.greatest(F.lit(0.5), F.lit(1.5) - F.col("income") / 80000.0)
                        + F.lit(0.004) * rate)
    status = (F.when(u("default") < p_default, "defaulted")
              .when((issue < F.lit(dt.date(2024, 6, 1))) & (u("paid") < 0.4), "paid")
              .otherwise("current"))
    return picked.select(F.col("loan_id").cast("long"), "customer_id",
                         _cents(_between(u("amount"), 2000.0, 40000.0)).alias("loan_amount"),
                         rate.cast("decimal(5,2)").alias("interest_rate"),
                         issue.alias("issue_date"), due.alias("due_date"), status.alias("status"))


def generate_bank_dataset(spark: SparkSession, out: str, n_customers: int, n_transactions: int,
                          n_loans: int, seed: int = 42) -> DataFrame:
    """Generate customers, accounts, transactions (anomalies planted) and
    loans, write each as headed CSV under ``out/<table>``, and return the
    row count of every written table."""
    from functools import reduce

    from ledgerlens.sources.csv_files import write_csv

    customers = generate_customers(spark, n_customers, seed)
    accounts = generate_accounts(customers, seed)
    txns = generate_transactions(accounts, customers, n_transactions, seed)
    loans = generate_loans(customers, n_loans, seed)
    tables = {"customers": customers, "accounts": accounts, "transactions": txns, "loans": loans}
    for name, df in tables.items():
        write_csv(df, f"{out}/{name}")
    counts = [spark.read.options(header="true", lineSep="\r\n").csv(f"{out}/{name}")
              .agg(F.count(F.lit(1)).alias("row_count"))
              .select(F.lit(name).alias("table_name"), F.lit(f"{out}/{name}").alias("path"), "row_count")
              for name in tables]
    return reduce(DataFrame.unionByName, counts)
