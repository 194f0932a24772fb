"""Ordered per-key results without a window over a whole key.

A Spark window puts every row of a key into one task, and adaptive execution
splits skewed joins but never windows. So no operator here orders the rows of
a key. Rows are first reduced to instants (one row per key and timestamp,
combined before the shuffle, so copies collapse); instants are ordered within
their calendar day; and what a day needs from the days before it comes from a
table with one row per key and day. The result of an instant is joined back to
its rows, a join that adaptive execution can split. Every key takes this way,
whatever its size.

Where a whole table has to be ordered, it is dealt out by ranges of the full
sort key and written, so that each range can be numbered by itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.rules import epoch_seconds
from ledgerlens.plans.store import write_table

DAY = "_day"
DAY_SECONDS = 86_400


def day_of(ts: str) -> Column:
    """Day number of a timestamp; undated rows form a day before all others."""
    return F.coalesce(F.floor(epoch_seconds(ts) / DAY_SECONDS), F.lit(-(1 << 40))).cast("long")


def join_back(rows: DataFrame, table: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` where NULL equals NULL; the table's keys are dropped."""
    right = table.select(*[F.col(c).alias(f"_r_{c}") if c in keys else F.col(c) for c in table.columns])
    on = [rows[k].eqNullSafe(right[f"_r_{k}"]) for k in keys]
    return rows.join(right, on, how).drop(*[f"_r_{k}" for k in keys])


def instant_totals(rows: DataFrame, key: str, ts: str, value: str, out: str) -> DataFrame:
    """One row per key and instant: the sum of ``value`` over the key's rows at or before it.

    Rows with equal timestamps share one total, undated rows come first, NULL
    values add nothing, and a total over only NULLs is NULL.
    """
    instants = rows.groupBy(key, ts).agg(F.sum(value).alias("_sum")).withColumn(DAY, day_of(ts))
    earlier = Window.partitionBy(key).orderBy(DAY).rowsBetween(Window.unboundedPreceding, -1)
    days = instants.groupBy(key, DAY).agg(F.sum("_sum").alias("_day_sum")).select(
        key, DAY, F.sum("_day_sum").over(earlier).alias("_carried"))
    within = F.sum("_sum").over(Window.partitionBy(key, DAY).orderBy(ts)
                                .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return join_back(instants.withColumn("_within", within), days, [key, DAY]).select(
        key, ts, F.coalesce(F.col("_within") + F.col("_carried"), "_within", "_carried").alias(out))


def running_sum(rows: DataFrame, key: str, ts: str, value: str, out: str) -> DataFrame:
    """Every row with the total of its instant (see ``instant_totals``)."""
    return join_back(rows, instant_totals(rows, key, ts, value, out), [key, ts])


def flagged_runs(instants: DataFrame, keys: list[str], ts: str, flag: str, value: str) -> DataFrame:
    """Unbroken runs of instants that carry ``flag``: ``started_at``, ``ended_at``
    (the first instant after the run, NULL if there is none) and ``peak``, the
    greatest ``value`` in it. There is one row per key and instant.

    A day needs two things from the days before it: whether the last instant
    was flagged, and how many runs had started.
    """
    rows = instants.withColumn(DAY, day_of(ts))
    within, across = Window.partitionBy(*keys, DAY).orderBy(ts), Window.partitionBy(*keys).orderBy(DAY)
    days = rows.groupBy(*keys, DAY).agg(F.max(F.struct(ts, flag)).alias("_last")).select(
        *keys, DAY, F.lag(F.col("_last")[flag]).over(across).alias("_before"))
    was = F.coalesce("_here", "_before", F.lit(False))
    edges = join_back(rows.withColumn("_here", F.lag(flag).over(within)), days, [*keys, DAY]) \
        .withColumns({"_starts": F.col(flag) & ~was, "_ends": ~F.col(flag) & was}).where(F.col(flag) | F.col("_ends"))
    started = edges.groupBy(*keys, DAY).agg(F.count_if("_starts").alias("_n")).select(
        *keys, DAY, F.coalesce(F.sum("_n").over(across.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_earlier"))
    number = F.sum(F.col("_starts").cast("int")).over(within.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return join_back(edges.withColumn("_number", number), started, [*keys, DAY]) \
        .groupBy(*keys, (F.col("_number") + F.col("_earlier")).alias("_run")) \
        .agg(F.max(F.when(F.col("_starts"), F.col(ts))).alias("started_at"),
             F.max(F.when(F.col("_ends"), F.col(ts))).alias("ended_at"),
             F.max(F.when(F.col(flag), F.col(value))).alias("peak")).drop("_run")


def instant_heads(rows: DataFrame, key: str, ts: str, tie: list[str]) -> DataFrame:
    """One row per instant: ``_head``, the smallest ``tie`` there (the row that
    comes first), and ``_prev``, the time of the key's previous instant."""
    instants = rows.groupBy(key, ts).agg(F.min(F.struct(*tie)).alias("_head")).withColumn(DAY, day_of(ts))
    days = instants.groupBy(key, DAY).agg(F.max(ts).alias("_last")).select(
        key, DAY, F.lag("_last").over(Window.partitionBy(key).orderBy(DAY)).alias("_before"))
    here = F.lag(ts).over(Window.partitionBy(key, DAY).orderBy(ts))
    return join_back(instants.withColumn("_here", here), days, [key, DAY]).select(
        key, ts, "_head", F.coalesce("_here", "_before").alias("_prev"))


def days_near(sec: Column, seconds: int) -> Column:
    """The numbers of the days that lie at most ``seconds`` from an instant, one row for each."""
    first, last = [F.floor(at / DAY_SECONDS).cast("long") for at in (sec - seconds, sec + seconds)]
    return F.explode(F.sequence(first, last))


def members_of_dense_spans(df: DataFrame, key: str, ts: str, min_count: int, span_seconds: int,
                           days: DataFrame | None = None) -> DataFrame:
    """Rows that lie in some closed span of ``span_seconds`` holding at least
    ``min_count`` rows of their key. Rows need a key and a timestamp.

    A row is a member when some row at most a span earlier starts a span with
    enough rows. What an instant depends on lies within one span of it, so
    instants are also copied into the days they are that close to. With
    ``days`` (distinct keys and day numbers, ``DAY``) only rows of these days are returned.
    """
    sec = F.col("_sec")
    instants = df.withColumn("_sec", epoch_seconds(ts)).groupBy(key, "_sec").agg(F.count(F.lit(1)).alias("_n"))
    near = instants.withColumn(DAY, days_near(sec, span_seconds))
    if days is not None:
        near = near.join(days.hint("shuffle_hash"), [key, DAY], "left_semi")
    w = Window.partitionBy(key, DAY).orderBy("_sec")
    near = near.withColumn("_start", (F.sum("_n").over(w.rangeBetween(0, span_seconds)) >= min_count).cast("int")) \
        .withColumn("_member", F.max("_start").over(w.rangeBetween(-span_seconds, 0)))
    members = near.where((F.col(DAY) == F.floor(sec / DAY_SECONDS)) & (F.col("_member") == 1)).select(key, "_sec")
    return df.withColumn("_sec", epoch_seconds(ts)).join(members, [key, "_sec"], "left_semi").select(*df.columns)


def in_ranges(df: DataFrame, order: list[Column]) -> DataFrame:
    """The rows written in ranges of ``order``, each row with the number of its range."""
    return write_table(df.sparkSession, df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()), "ranges")


def row_numbers(df: DataFrame, order: list[str], out: str) -> DataFrame:
    """Dense numbers 1..n in ``order`` (NULLs first). Rows equal in the whole
    order lie in one range, so ``order`` should tell rows apart."""
    rows = in_ranges(df, [F.col(c).asc_nulls_first() for c in order])
    before = Window.partitionBy(F.lit(0)).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = rows.groupBy("_range").count().select(
        "_range", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"))
    number = F.row_number().over(Window.partitionBy("_range").orderBy(*[F.col(c).asc_nulls_first() for c in order]))
    return rows.withColumn("_number", number).join(ranges, "_range") \
        .withColumn(out, (F.col("_number") + F.col("_before")).cast("long")).drop("_range", "_number", "_before")


def rank_desc(df: DataFrame, key: str, value: str, out: str) -> DataFrame:
    """``1 + number of rows of the same key with a larger value``: ties share a
    rank and leave gaps. Only distinct values are ordered, each with its count."""
    values = df.groupBy(key, value).agg(F.count(F.lit(1)).alias("_n"))
    values = in_ranges(values, [F.col(key).asc_nulls_first(), F.col(value).desc_nulls_last()])
    larger = Window.partitionBy(key).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = values.groupBy(key, "_range").agg(F.sum("_n").alias("_sum")).select(
        key, "_range", F.coalesce(F.sum("_sum").over(larger), F.lit(0)).alias("_before"))
    here = Window.partitionBy(key, "_range").orderBy(F.col(value).desc_nulls_last()) \
        .rowsBetween(Window.unboundedPreceding, -1)
    ranks = join_back(values.withColumn("_here", F.coalesce(F.sum("_n").over(here), F.lit(0))), ranges, [key, "_range"]) \
        .select(key, value, (F.col("_before") + F.col("_here") + 1).cast("int").alias(out))
    return join_back(df, ranks, [key, value])


# Largest number of copies generated from one row by a single task.
REPEAT_CHUNK = 100_000


def repeat_rows(df: DataFrame, count: str, chunk: int = REPEAT_CHUNK) -> DataFrame:
    """Each row ``count`` times (``count`` >= 0), generated in chunks of at most
    ``chunk`` rows that are spread over tasks, so a row standing for a huge
    number of identical copies is not expanded in one task."""
    n = F.col(count)
    chunks = (df.where(n > 0)
              .withColumn("_chunk", F.explode(F.sequence(F.lit(0).cast("long"),
                                                         F.ceil(n / chunk).cast("long") - 1)))
              .withColumn("_take", F.least(F.lit(chunk).cast("long"), n - F.col("_chunk") * chunk)))
    spread = chunks.repartition(F.col("_chunk"), *[F.col(c) for c in df.columns if c != count][:2])
    return (spread.withColumn("_one", F.explode(F.array_repeat(F.lit(1), F.col("_take").cast("int"))))
            .drop("_chunk", "_take", "_one", count))


def rows_near(df: DataFrame, key: str, ts: str, seconds: int) -> DataFrame:
    """Per key and instant (``ts``) of ``df``: ``_near``, the number of the key's rows at most ``seconds``
    before or after it, its own included. Undated rows are near none.

    An instant is copied into each day that it is that close to, and counted there.
    """
    instants = df.where(F.col(ts).isNotNull()).withColumn("_sec", epoch_seconds(ts)).groupBy(key, ts, "_sec") \
        .agg(F.count(F.lit(1)).alias("_n"))

    def day(at: Column) -> Column:
        return F.floor(at / DAY_SECONDS).cast("long")

    sec = F.col("_sec")
    copied = instants.withColumn(DAY, F.explode(F.sequence(day(sec - seconds), day(sec + seconds))))
    around = Window.partitionBy(key, DAY).orderBy("_sec").rangeBetween(-seconds, seconds)
    return copied.withColumn("_near", F.sum("_n").over(around)).where(F.col(DAY) == day(sec)).select(key, ts, "_near")
