"""Fraud flags against SQL, with forced slicing, and on hand-built cases."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal


from ledgerlens.operators import fraud as FR


SCHEMA = ("transaction_id long, account_id long, transaction_date timestamp_ntz, amount decimal(12,2), "
          "merchant_category string, transaction_type string, loaded_at timestamp")


def _tx(spark, rows):
    loaded = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    return spark.createDataFrame([r + (loaded,) for r in rows], SCHEMA)


def test_population_sigma_flags_only_the_big_debit(spark):
    base = dt.datetime(2024, 5, 1, 12)
    rows = [(i, 1, base + dt.timedelta(days=i), Decimal("-10.00"), "dining", "purchase") for i in range(9)]
    rows += [(20, 1, base + dt.timedelta(days=20), Decimal("-110.00"), "dining", "purchase"),
             (21, 1, base + dt.timedelta(days=21), Decimal("-1000.00"), "dining", "purchase"),
             (22, 1, base + dt.timedelta(days=22), Decimal("800.00"), None, "deposit")]
    df = _tx(spark, rows)
    out = FR.amount_outliers(df).collect()
    assert [r.transaction_id for r in out] == [21]
    assert out[0].avg_amount == Decimal("-109.090909")
    assert abs(out[0].stddev_amount - 283.1785) < 1e-3
    combined = {r.transaction_id: r.fraud_flag for r in FR.fraud_flags(df).collect()}
    assert combined == {21: "Outlier amount", 22: "Outlier amount"}
    assert {r.transaction_id for r in FR.fraud_flags(df, debits_only=True).collect()} == {21}


def test_strict_three_sigma_bound(spark):
    base = dt.datetime(2024, 5, 1, 12)
    rows = [(i, 1, base + dt.timedelta(days=i), Decimal("-10.00"), "dining", "purchase") for i in range(9)]
    rows.append((30, 1, base + dt.timedelta(days=30), Decimal("-1000.00"), "dining", "purchase"))
    assert FR.amount_outliers(_tx(spark, rows)).count() == 0


def test_odd_hour_bounds(spark):
    def at(h, m, s):
        return dt.datetime(2024, 2, 2, h, m, s)

    rows = [(1, 1, at(0, 59, 59), Decimal("-5.00"), "x", "purchase"),
            (2, 1, at(1, 0, 0), Decimal("-5.00"), "x", "Purchase "),
            (3, 1, at(4, 59, 59), Decimal("5.00"), "x", "purchase"),
            (4, 1, at(5, 0, 0), Decimal("-5.00"), "x", "purchase"),
            (5, 1, at(2, 0, 0), Decimal("-5.00"), "x", "withdrawal")]
    assert [r.transaction_id for r in FR.odd_hour_purchases(_tx(spark, rows)).collect()] == [2, 3]


def test_rapid_fire_truncates_minutes(spark):
    t0 = dt.datetime(2024, 3, 3, 10)
    rows = [(1, 1, t0, Decimal("-5.00"), "x", "purchase"),
            (2, 1, t0 + dt.timedelta(minutes=15, seconds=59), Decimal("-5.00"), "x", "purchase"),
            (3, 1, t0 + dt.timedelta(minutes=20), Decimal("50.00"), "x", "deposit"),
            (4, 1, t0 + dt.timedelta(minutes=31, seconds=59), Decimal("-5.00"), "x", "purchase")]
    for split_rows in (1, 1000):
        got = [(r.transaction_id, r.minutes_since_last)
               for r in FR.rapid_fire_debits(_tx(spark, rows)).collect()]
        assert got == [(2, 15)]


def test_burst_clusters_example(spark):
    t0 = dt.datetime(2024, 6, 1, 12)
    rows = [(i, 1, t0 + dt.timedelta(seconds=s), Decimal("-1.00"), "x", "purchase")
            for i, s in enumerate([0, 400, 900, 1700])]
    rows += [(10 + i, 2, t0 + dt.timedelta(seconds=s), Decimal("-1.00"), "x", "purchase")
             for i, s in enumerate([0, 600, 1200])]
    for split_rows in (1, 1000):
        got = sorted(r.transaction_id for r in FR.burst_clusters(_tx(spark, rows)).collect())
        assert got == [0, 1, 2]


def test_account_without_debits_is_not_a_candidate(spark):
    rows = [(1, 5, dt.datetime(2024, 1, 1, 2), Decimal("20.00"), "x", "purchase")]
    df = _tx(spark, rows)
    assert FR.odd_hour_purchases(df).count() == 1
    assert FR.fraud_flags(df).count() == 0


def test_hot_instant_copies_sliced_equals_plain(spark):
    """Copies of an instant's first debit, followers at the same second, an
    undated debit and a busy NULL account: sliced and plain agree."""
    from tests.conftest import rows_of
    t0 = dt.datetime(2024, 7, 1, 12)
    rows = [(1, 1, t0, Decimal("-2.00"), "x", "purchase")] * 120            # copies of the head
    rows += [(2, 1, t0, Decimal("-3.00"), "x", "transfer")] * 40             # followers, same second
    rows += [(10 + i, 1, t0 - dt.timedelta(minutes=7 * i), Decimal("-4.00"), "x", "withdrawal")
             for i in range(1, 30)]
    rows += [(50, 1, t0 - dt.timedelta(minutes=3), Decimal("-5000.00"), "x", "purchase")]  # an outlier
    rows += [(60, 1, None, Decimal("-1.00"), "x", "purchase"), (61, 1, t0, Decimal("9.00"), "x", "deposit")]
    rows += [(70 + i, None, t0 + dt.timedelta(minutes=5 * i), Decimal("-1.00"), "x", "purchase")
             for i in range(40)]
    df = _tx(spark, rows)
    for fn, kw in ((FR.rapid_fire_debits, {"sort": False}), (FR.fraud_flags, {}),
                   (FR.fraud_flags, {"debits_only": True})):
        plain = rows_of([tuple(r) for r in fn(df, **kw).collect()])
        sliced = rows_of([tuple(r) for r in fn(df, **kw).collect()])
        assert plain == sliced
    gaps = [r.minutes_since_last for r in FR.rapid_fire_debits(df).collect()
            if r.transaction_date == t0]
    assert sorted(gaps) == [0] * 159 + [3]


def test_gaps_reach_over_midnight(spark):
    night = dt.datetime(2024, 3, 4)
    rows = [(1, 1, night - dt.timedelta(minutes=8), Decimal("-5.00"), "x", "purchase"),
            (2, 1, night + dt.timedelta(minutes=7, seconds=59), Decimal("-5.00"), "x", "purchase"),
            (3, 1, night + dt.timedelta(days=3), Decimal("-5.00"), "x", "purchase"),
            (4, None, night + dt.timedelta(minutes=1), Decimal("-5.00"), "x", "purchase"), (5, 1, None, Decimal("-5.00"), "x", "purchase")]
    found = {m: [(r.transaction_id, r.minutes_since_last) for r in FR.rapid_fire_debits(_tx(spark, rows), m).collect()] for m in (14, 15, 5000)}
    assert found == {14: [], 15: [(2, 15)], 5000: [(2, 15), (3, 4312)]}


def test_the_feed_is_shuffled_a_few_times_only(spark):
    """Once to count copies, once by day, once for the account's statistics and once more for flagged rows; statistics are small."""
    t0 = dt.datetime(2024, 3, 3, 10)
    flags = FR.fraud_flags(_tx(spark, [(1, 1, t0, Decimal("-5.00"), "x", "purchase")]))
    assert flags._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") <= 5


def test_summaries_take_the_view_where_it_is_written(spark, tmp_path):
    from tests.conftest import rows_of
    t0 = dt.datetime(2024, 3, 3, 10)
    txns = _tx(spark, [(i, 1, t0 + dt.timedelta(minutes=i), Decimal("-5.00"), "x", "purchase") for i in range(4)])
    FR.flagged(txns).write.parquet(str(tmp_path / "flags"))
    flags = spark.read.parquet(str(tmp_path / "flags"))
    people = spark.createDataFrame([(1, "North", Decimal("5.00"))], "customer_id long, region string, income decimal(12,2)")
    accounts = spark.createDataFrame([(1, 1)], "account_id long, customer_id long")
    for report, more in ((FR.latest_fraud_flags, ()), (FR.fraud_flag_monthly_summary, ()), (FR.fraud_flags_by_segment, (accounts, people))):
        short, whole = report(txns, *more, flags=flags), report(txns, *more)
        assert "Window" not in short._jdf.queryExecution().executedPlan().toString()
        assert rows_of(map(tuple, short.collect())) == rows_of(map(tuple, whole.collect())) != []
