"""Cases, restatements, facts and change logs against plain Python readings."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

from ledgerlens.operators import restatements
from ledgerlens.plans import facts
from tests.test_plain_readings import bank, folder
from tests.test_report_values import norm


def test_restatements(spark, folder, bank):
    versions, months = defaultdict(dict), set()
    for t in bank["txns"]:
        versions[t["transaction_id"]][t["loaded_at"].replace(tzinfo=None)] = t
        months |= {t["transaction_date"].strftime("%Y-%m")} if t["transaction_date"] else set()
    expected = {}
    for month in months:
        year, number = map(int, month.split("-"))
        close, sums = dt.datetime(year + number // 12, number % 12 + 1, 1), [0] * 6
        for rows in versions.values():
            def share(row):
                return (row["amount"] or 0) if row["transaction_date"] and row["transaction_date"].strftime("%Y-%m") == month else 0

            now, known = rows[max(rows)], [at for at in rows if at < close]
            if known:
                before = share(rows[max(known)])
                sums[0] += before
                sums[3] += share(now) != before
                sums[4] += share(now) - before
            else:
                sums[1] += bool(now["transaction_date"]) and now["transaction_date"].strftime("%Y-%m") == month
                sums[2] += share(now)
            sums[5] += share(now)
        expected[month] = sums
    found = restatements.cash_flow_restatements_job(spark, folder).collect()
    assert {r.month: list(r)[1:] for r in found} == expected and len(found) == len(months)


def test_only_rows_with_changed_keys_are_compared(spark):
    before = spark.createDataFrame([(1, "a", 1), (2, "a", 1)], "id long, v string, w long")
    after = spark.createDataFrame([(2, "b", 1), (3, "c", 1)], "id long, v string, w long")
    log = facts.changes("t", before, after, "id")
    assert "LeftSemi" in log._jdf.queryExecution().optimizedPlan().toString()
    assert sorted(map(tuple, log.collect())) == [("t", 2, "changed", "v", "a", "b"), ("t", 3, "added", None, None, None)]
