"""Connected components over links of any number, with the smallest id as label.

Each round does two things to a table of links (node, smaller node): a node
with several smaller neighbours keeps the smallest and passes it on to the
others, and a link whose end has a smaller neighbour itself moves there. The
table never grows and ends as one link from each node to its label, after
about as many rounds as the logarithm of the longest path.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.texts import written

#: A node that very many others link to, or a very large group, is spread over this many join keys.
SALTS = 32


def with_lowest(links: DataFrame, lowest: DataFrame, on: str) -> DataFrame:
    """Left join of ``links`` with ``lowest (node, low)``; hub nodes are salted."""
    salted = lowest.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    salt = F.pmod(F.xxhash64("high", "lower"), F.lit(SALTS))
    return links.join(salted, (links[on] == salted["node"]) & (salt == salted["_salt"]), "left").drop("node", "_salt")


def with_group_value(rows: DataFrame, group: str, combine: Callable[[Column | str], Column], value: str, spread: str,
                     out: str) -> DataFrame:
    """Adds ``out``: ``value`` over the rows with an equal ``group``, put together by ``combine`` (a sum or a
    minimum, say). Nulls are equal.

    Rows are combined per group and hash of ``spread`` first, and meet the results on both, so a group
    of any size is dealt over ``SALTS`` keys.
    """
    salt = F.pmod(F.xxhash64(spread), F.lit(SALTS))
    parts = rows.groupBy(F.col(group).alias("_group"), salt.alias("_salt")).agg(combine(value).alias("_part")) \
        .select("_group", "_salt", combine("_part").over(Window.partitionBy("_group")).alias(out))
    return rows.join(parts, F.col(group).eqNullSafe(F.col("_group")) & (salt == F.col("_salt"))).drop("_group", "_salt")


def join_labels(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``label`` holds for each place the first one it is connected to; the result also knows the links ``a, b``."""
    while (label[a] != label[b]).any():
        np.minimum.at(label, np.maximum(label[a], label[b]), np.minimum(label[a], label[b]))
        while (label[label] != label).any():
            label = label[label]
    return label


def connected_components(links: DataFrame, name: str = "components") -> DataFrame:
    """``node, component`` for every node with a link, from links ``(a, b)``.

    Order, repeats and links of a node with itself do not matter; null ends are ignored.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("lower")).distinct()
    links = written(links, name)
    while True:
        lowest = links.groupBy("high").agg(F.min("lower").alias("low")).withColumnRenamed("high", "node")
        hooked = with_lowest(links, lowest, "high").select(
            F.explode(F.array(F.struct(F.col("high"), F.col("low").alias("lower")),
                              F.struct(F.col("lower").alias("high"), F.col("low").alias("lower")))).alias("link")
        ).select("link.*").where("high <> lower").distinct()
        hooked = written(hooked, name)
        lowest = hooked.groupBy("high").agg(F.min("lower").alias("low")).withColumnRenamed("high", "node")
        links = written(with_lowest(hooked, lowest, "lower").select(
            "high", F.coalesce("low", "lower").alias("lower"), F.col("low").isNotNull().alias("moved")).distinct(), name)
        nodes, rows, moved = links.agg(F.count_distinct("high"), F.count("*"), F.max("moved")).first()
        if nodes == rows and not moved:
            return links.select(F.col("high").alias("node"), F.col("lower").alias("component")).unionByName(
                links.select(F.col("lower").alias("node"), F.col("lower").alias("component")).distinct())
        links = links.drop("moved")
