"""Streaming queries: fed in arrival order, stopped and restarted halfway,
they end with exactly the batch results."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from ledgerlens.sources.tables import TXNS, read_table
from ledgerlens.streaming.current import current_txns, month_versions, upsert_txns

N_FILES = 6


@pytest.fixture(scope="module")
def feed(spark, sf0001, tmp_path_factory):
    """The feed cut into files by arrival time (loaded_at), oldest first."""
    txns = read_table(spark, sf0001, "txns")
    ranked = txns.withColumn("_f", F.ntile(N_FILES).over(Window.orderBy("loaded_at")))
    folder = tmp_path_factory.mktemp("feed")
    parts = []
    for i in range(1, N_FILES + 1):
        path = folder / f"part{i}"
        ranked.where(F.col("_f") == i).drop("_f").coalesce(1).write.parquet(str(path))
        parts.append(path)
    return txns, parts


def _run_in_two_halves(spark, feed, tmp_path, fn):
    txns, parts = feed
    src = tmp_path / "src"
    src.mkdir()
    root = str(tmp_path / "state")
    for i, part in enumerate(parts):
        for f in part.iterdir():
            if f.name.endswith(".parquet"):
                (src / f"{i:02d}-{f.name}").write_bytes(f.read_bytes())
        if i == len(parts) // 2 - 1:
            fn(spark, str(src), root, max_files_per_trigger=1)
    return fn(spark, str(src), root, max_files_per_trigger=1), txns


def _write_feed_file(spark, folder, name, rows):
    import datetime as dt
    from decimal import Decimal
    loaded = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame(
        [(i, a, t, Decimal(x), "dining", "purchase", loaded) for i, a, t, x in rows],
        "transaction_id long, account_id long, transaction_date timestamp_ntz, amount decimal(12,2), "
        "merchant_category string, transaction_type string, loaded_at timestamp")
    tmp = folder.parent / f"_{name}"
    df.coalesce(1).write.parquet(str(tmp))
    for f in tmp.iterdir():
        if f.name.endswith(".parquet"):
            (folder / f"{name}.parquet").write_bytes(f.read_bytes())


def test_ingested_table_holds_one_row_per_transaction_after_each_batch(spark, tmp_path):
    import datetime as dt
    from decimal import Decimal
    arrived = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    january, march = dt.datetime(2024, 1, 5), dt.datetime(2024, 3, 5)
    root = str(tmp_path)

    def batch(number, *rows):
        made = [(i, 7, at, Decimal(x), "dining", "purchase", arrived + dt.timedelta(days=day)) for i, at, x, day in rows]
        upsert_txns(spark.createDataFrame(made, TXNS), root, number)
        return sorted((r.transaction_id, r.transaction_date, str(r.amount)) for r in current_txns(spark, root).collect())

    # Made-up feed: a repeat, an undated row, then corrections that move rows to another month.
    assert batch(0, (1, january, "-1.00", 0), (1, january, "-1.00", 0), (2, march, "-2.00", 0), (3, None, "-3.00", 0)) \
        == [(1, january, "-1.00"), (2, march, "-2.00"), (3, None, "-3.00")]
    before = month_versions(spark, root)
    second = [(1, march, "-9.00"), (2, march, "-2.00"), (3, None, "-3.00")]
    assert batch(1, (1, march, "-9.00", 1)) == second
    after = month_versions(spark, root)
    assert set(after) == {"2024-03", "undated"} and after["undated"] == before["undated"]
    assert batch(1, (1, march, "-9.00", 1)) == second  # the same batch once more, as after a failure
    assert batch(2, (1, january, "-5.00", 0)) == second  # an older version comes late
    assert batch(3) == second
