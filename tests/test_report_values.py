"""Values of the reports, the fraud view and the loads against plain Python readings of the tables."""

from __future__ import annotations

import datetime as dt
import statistics
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

import pandas as pd
import pytest

from ledgerlens.operators import fraud
from ledgerlens.plans import generate
from ledgerlens.sources.tables import bank_tables
from tests.test_plain_readings import EARLY, bank, clean, debits, folder, gaps


@pytest.fixture(scope="module")
def loans(folder):
    table = pd.read_parquet(f"{folder}/loans.parquet")
    return [dict(zip(table.columns, map(clean, r))) for r in table.astype(object).itertuples(index=False)]


def tier(income):
    if income is not None and income < 40000:
        return "Low Income"
    if income is not None and 40000 <= income <= 80000:
        return "Middle Income"
    return "Upper-Middle Income" if income is not None and 80001 <= income <= 120000 else "High Income"


def norm(text):
    return text and text.strip(" ").lower()


def month(row):
    return row["transaction_date"] and row["transaction_date"].strftime("%Y-%m")


def half_up(value: Fraction, places=2):
    return (Decimal(value.numerator) / Decimal(value.denominator)).quantize(Decimal(1).scaleb(-places), ROUND_HALF_UP)


def rows_of(df):
    return Counter(map(tuple, df.collect()))


@pytest.fixture(scope="module")
def owned(bank):
    """Transactions with their account's owner."""
    owner = {a["account_id"]: a["customer_id"] for a in bank["accounts"]}
    return [(owner[t["account_id"]], t) for t in bank["txns"] if t["account_id"] in owner]


@pytest.fixture(scope="module")
def flagged(bank):
    """Rows of the combined fraud view with their labels."""
    mine, rapid = debits(bank), Counter()
    for rows in mine.values():
        rapid.update(id(r) for r, gap in gaps(rows) if gap <= 15)
    stats = {a: (statistics.fmean(x), statistics.pstdev(x)) for a, x in ((a, [float(r["amount"]) for r in rows]) for a, rows in mine.items())}
    found = []
    for t in bank["txns"]:
        if t["account_id"] is None or t["account_id"] not in stats:
            continue
        mean, deviation = stats[t["account_id"]]
        if t["amount"] is not None and abs(float(t["amount"]) - mean) > 3 * deviation * (1 + 1e-9) + 1e-6:
            found.append((t, "Outlier amount"))
        elif norm(t["transaction_type"]) == "purchase" and t["transaction_date"] and 1 <= t["transaction_date"].hour <= 4:
            found.append((t, "Odd hour"))
        elif id(t) in rapid:
            found.append((t, "Rapid-fire burst"))
    return found


COPIED = ("transaction_id", "account_id", "transaction_date", "amount", "transaction_type")


def test_fraud_view_and_its_summaries(spark, folder, bank, flagged):
    assert rows_of(fraud.fraud_flags_job(spark, folder)) == Counter((*(t[c] for c in COPIED), flag) for t, flag in flagged)

    latest = sorted(flagged, key=lambda f: (f[0]["transaction_id"], f[0]["loaded_at"]))
    latest = sorted(latest, key=lambda f: f[0]["transaction_date"] or EARLY, reverse=True)[:100]
    assert [tuple(r) for r in fraud.latest_fraud_flags_job(spark, folder).collect()] == [(*(t[c] for c in COPIED), flag) for t, flag in latest]

    groups, regions = defaultdict(list), defaultdict(list)
    owner, person = {a["account_id"]: a["customer_id"] for a in bank["accounts"]}, {c["customer_id"]: c for c in bank["customers"]}
    for t, flag in flagged:
        groups[month(t), flag].append(t)
        customer = person.get(owner.get(t["account_id"]))
        if customer:
            regions[customer["region"], tier(customer["income"]), flag].append(customer["customer_id"])
    assert rows_of(fraud.fraud_flag_monthly_summary_job(spark, folder)) == Counter(
        (*k, len(v), len({t["account_id"] for t in v}), sum(abs(t["amount"] or 0) for t in v)) for k, v in groups.items())
    assert rows_of(fraud.fraud_flags_by_segment_job(spark, folder)) == Counter((*k, len(v), len(set(v))) for k, v in regions.items())


def test_generated_customers_keep_their_rates(spark, sf001):
    rows, n = generate.generate_customers_job(spark, sf001).collect(), bank_tables(spark, sf001).customers.count()
    assert sorted(r.customer_id for r in rows) == list(range(1, n + 1)) and all(r.full_name and len(r.full_name) <= 100 for r in rows)
    assert {r.signup_date.year for r in rows} == set(range(2018, 2024))
    for region, factor in {"North": 1.15, "South": 0.9, "East": 1.05, "West": 1.2, "Central": 0.95}.items():
        mine = [float(r.income) for r in rows if r.region == region]
        assert abs(len(mine) - n / 5) < 4 * (n * 0.16) ** 0.5
        assert abs(statistics.fmean(mine) / factor - 60000) < 4 * 20000 / len(mine) ** 0.5 + 100
