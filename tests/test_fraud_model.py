"""Exact outlier bounds, and the fraud model on made-up feeds."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from pyspark.ml import PipelineModel

from ledgerlens.operators import fraud, fraud_model

SCHEMA = ("transaction_id long, account_id long, transaction_date timestamp_ntz, amount decimal(12,2), merchant_category string, "
          "transaction_type string")
START = dt.datetime(2024, 1, 1, 12)


def beyond(x: int, amounts: list[int]) -> bool:
    """Whether ``x`` is more than three standard deviations from the mean."""
    n, total = len(amounts), sum(amounts)
    return (n * x - total) ** 2 > 9 * (n * sum(a * a for a in amounts) - total ** 2)


def test_outliers_are_compared_without_rounding(spark):
    """Nine equal debits, a large one, and one in between that is moved cent by cent to where the large one
    turns into an outlier. Nine equal debits and a large one alone lie exactly at the bound."""
    cases = [[low] * 9 + [low + far] for low in (1, 999_999) for far in (7, 10 ** 11)]
    for low in (1, 123_456_789):
        for far in (10 ** 3, 10 ** 7, 10 ** 11):
            inside, outside = far, 0
            while inside - outside > 1:
                middle = (inside + outside) // 2
                outside, inside = (middle, inside) if beyond(low + far, [low] * 9 + [low + middle, low + far]) else (outside, middle)
            cases += [[low] * 9 + [low + t, low + far] for t in (outside, inside)]
    rows = [(100 * k + i, k, START + dt.timedelta(days=i), -Decimal(a) / 100, None, "payment", START)
            for k, case in enumerate(cases) for i, a in enumerate(case)]
    expected = {100 * k + i for k, case in enumerate(cases) for i, a in enumerate(case) if beyond(a, case)}
    feed = spark.createDataFrame(rows, SCHEMA + ", loaded_at timestamp")
    assert {r.transaction_id for r in fraud.amount_outliers(feed).collect()} == expected
    assert {r.transaction_id for r in fraud.fraud_flags(feed).collect() if r.fraud_flag == fraud.OUTLIER} == expected
    assert len(expected) == 6


def known_rows(n: int) -> list[tuple]:
    """A made-up feed with large purchases, purchases at night and bursts, and rows with nulls."""
    random.seed(3)
    rows = []
    for i in range(n):
        account, at = random.randrange(40), START + dt.timedelta(days=random.randrange(300), minutes=random.randrange(500))
        kind = random.choice(["large_amount", "odd_hour", "burst"]) if random.random() < 0.05 else None
        amount = {"large_amount": 6000, "odd_hour": 700, "burst": 400, None: 60}[kind] * random.uniform(0.5, 1.5)
        at = at.replace(hour=3) if kind == "odd_hour" else at
        for k in range(4 if kind == "burst" else 1):
            rows.append((len(rows), account, at + dt.timedelta(minutes=3 * k), -Decimal(f"{amount:.2f}"), "dining", "purchase", kind))
    rows += [(len(rows) + i, None, None, None, None, None, None) for i in range(5)]
    return rows


def test_scores_tell_anomalies_from_ordinary_rows(spark, tmp_path):
    rows = known_rows(1500)
    known = spark.createDataFrame(rows, SCHEMA + ", planted_kind string")
    feed = known.drop("planted_kind").limit(200)
    feed = feed.unionByName(feed.limit(5))
    found = {r.transaction_id: r for r in fraud_model.fraud_model(spark, known, feed, str(tmp_path / "m")).collect()}
    assert len(found) == len(rows) and all(found[r[0]].planted == (r[-1] is not None) for r in rows)
    planted, ordinary = ([r.score for r in found.values() if r.planted == p] for p in (True, False))
    wins = sum((a > b) + (a == b) / 2 for a in planted for b in ordinary)
    assert wins / len(planted) / len(ordinary) > 0.9 and all(0 <= s <= 1 for s in planted + ordinary)
    scored = spark.read.parquet(str(tmp_path / "m" / "scored_txns"))
    assert scored.count() == 205 and scored.where("score is null").isEmpty()
    assert len(PipelineModel.load(str(tmp_path / "m" / "model")).stages) == 3


def test_a_fold_never_learns_from_its_own_accounts(spark):
    """One account's labels are turned round; its scores stay as they were."""
    rows = known_rows(600)
    turned = [(*r[:-1], (None if r[-1] else "burst") if r[1] == 7 else r[-1]) for r in rows]

    def scores(data):
        known = spark.createDataFrame(data, SCHEMA + ", planted_kind string").selectExpr("*", "planted_kind is not null planted")
        found = fraud_model.cross_fitted_scores(fraud_model.transaction_features(known.coalesce(1)))
        return {r.transaction_id: r.score for r in found.collect()}

    before, after = scores(rows), scores(turned)
    assert all(abs(before[r[0]] - after[r[0]]) < 1e-9 for r in rows if r[1] == 7)
    assert any(abs(before[r[0]] - after[r[0]]) > 1e-6 for r in rows if r[1] != 7)


def test_nothing_known_gives_scores_all_the_same(spark, tmp_path):
    none = spark.createDataFrame([], SCHEMA + ", planted_kind string")
    feed = spark.createDataFrame(known_rows(3), SCHEMA + ", planted_kind string").drop("planted_kind")
    assert fraud_model.fraud_model(spark, none, feed, str(tmp_path / "m")).count() == 0
    assert {r.score for r in spark.read.parquet(str(tmp_path / "m" / "scored_txns")).collect()} == {0.5}
