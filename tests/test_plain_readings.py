"""Balances, fraud rules, trends, ranks and cash flow against plain Python readings of the tables."""

from __future__ import annotations

import datetime as dt
import os
import statistics
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pandas as pd
import pytest

from ledgerlens.operators import fraud

EARLY = dt.datetime.min


def clean(value):
    return None if pd.isna(value) else value.to_pydatetime() if isinstance(value, pd.Timestamp) else value


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(data_root, request):
    """Ordinary tables, and if they are there tables with more NULLs and repeats."""
    path = f"{data_root}/{request.param}"
    return path if os.path.isdir(path) else pytest.skip(f"{path} is missing")


@pytest.fixture(scope="module")
def bank(folder):
    def rows(name):
        table = pd.read_parquet(f"{folder}/{name}.parquet")
        return [dict(zip(table.columns, map(clean, r))) for r in table.astype(object).itertuples(index=False)]

    return {name: rows(name) for name in ("customers", "accounts", "txns")}


def by_account(rows):
    groups = defaultdict(list)
    for r in rows:
        groups[r["account_id"]].append(r)
    for group in groups.values():
        group.sort(key=lambda r: (r["transaction_date"] or EARLY, r["transaction_id"], r["loaded_at"]))
    return groups


def debits(bank):
    return by_account([t for t in bank["txns"] if t["amount"] is not None and t["amount"] < 0])


def gaps(rows):
    for before, r in zip(rows, rows[1:]):
        if before["transaction_date"] and r["transaction_date"]:
            yield r, int((r["transaction_date"] - before["transaction_date"]).total_seconds() // 60)


def test_rapid_fire_debits(spark, folder, bank):
    expected = Counter((r["transaction_id"], r["account_id"], r["transaction_date"], r["amount"], gap)
                       for rows in debits(bank).values() for r, gap in gaps(rows) if gap <= 15)
    found = fraud.rapid_fire_debits_job(spark, folder).collect()
    assert Counter(tuple(r)[:5] for r in found) == expected
    keys = [(r.account_id or -1, r.transaction_date) for r in found]
    assert keys == sorted(keys)


def test_burst_clusters(spark, folder, bank):
    expected, span = Counter(), dt.timedelta(minutes=15)
    for account, rows in debits(bank).items():
        rows = [r for r in rows if r["transaction_date"]]
        times = [r["transaction_date"] for r in rows]
        starts = [t for t in times if bisect_right(times, t + span) - bisect_left(times, t) >= 3]
        if account is not None:
            expected.update((r["transaction_id"], r["transaction_date"]) for r in rows
                            if bisect_right(starts, r["transaction_date"]) > bisect_left(starts, r["transaction_date"] - span))
    found = fraud.burst_clusters_job(spark, folder).collect()
    assert Counter((r.transaction_id, r.transaction_date) for r in found) == expected


def test_amount_outliers(spark, folder, bank):
    expected = Counter()
    for account, rows in debits(bank).items():
        amounts = [float(r["amount"]) for r in rows]
        mean, bound = statistics.fmean(amounts), 3 * statistics.pstdev(amounts)
        if account is not None:
            expected.update(r["transaction_id"] for r in rows if abs(float(r["amount"]) - mean) > bound * (1 + 1e-9) + 1e-6)
    found = fraud.amount_outliers_job(spark, folder).collect()
    assert Counter(r.transaction_id for r in found) == expected
    sizes = [abs(r.amount) for r in found]
    assert sizes == sorted(sizes, reverse=True)


def test_exact_ties_with_the_bound_are_no_outliers(spark):
    # Nine equal debits and one other lie exactly three deviations apart.
    rows = [(a * 10 + i, a, dt.datetime(2024, 1, 1 + i), f"-{10 + a}.{a % 90 + 10}" if i else f"-{500 + 7 * a}.37", "purchase",
             dt.datetime(2024, 2, 1)) for a in range(400) for i in range(10)]
    table = spark.createDataFrame(rows, "transaction_id long, account_id long, transaction_date timestamp_ntz, "
                                        "amount string, transaction_type string, loaded_at timestamp")
    table = table.withColumn("amount", table["amount"].cast("decimal(12,2)"))
    assert fraud.amount_outliers(table).count() == 0
    assert fraud.fraud_flags(table).where("fraud_flag = 'Outlier amount'").count() == 0


def spend_per_customer(bank, month=False):
    owner, spend = {a["account_id"]: a["customer_id"] for a in bank["accounts"]}, defaultdict(int)
    for t in bank["txns"]:
        if t["account_id"] in owner:
            when = t["transaction_date"] and t["transaction_date"].strftime("%Y-%m")
            spend[(owner[t["account_id"]], when) if month else owner[t["account_id"]]] += max(0, -(t["amount"] or 0))
    return spend
