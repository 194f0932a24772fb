"""Segmentation against SQL and on tier and segment boundaries."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal


from ledgerlens.functions import rules


def test_income_tier_edges(spark):
    vals = ["39999.99", "40000", "80000", "80000.50", "80001", "120000", "120000.01", None]
    df = spark.createDataFrame([(Decimal(v) if v else None,) for v in vals], "income decimal(12,2)")
    got = [r[0] for r in df.select(rules.income_tier("income")).collect()]
    assert got == ["Low Income", "Middle Income", "Middle Income", "High Income", "Upper-Middle Income",
                   "Upper-Middle Income", "High Income", "High Income"]
    got = [r[0] for r in df.select(rules.income_tier("income", contiguous=True)).collect()]
    assert got == ["Low Income", "Middle Income", "Middle Income", "Upper-Middle Income",
                   "Upper-Middle Income", "Upper-Middle Income", "High Income", None]


def test_frequency_and_recency_edges(spark):
    df = spark.createDataFrame([(14, 30), (15, 31), (39, 90), (40, 91), (0, None)], "n long, d int")
    got = [(r[0], r[1]) for r in df.select(rules.frequency_segment("n"), rules.recency_segment("d")).collect()]
    assert got == [("Low Frequency", "Active"), ("Medium Frequency", "Cooling Off"),
                   ("Medium Frequency", "Cooling Off"), ("High Frequency", "Dormant"),
                   ("Low Frequency", "Dormant")]
