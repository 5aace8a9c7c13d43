"""Connected groups of linked items, as DataFrame joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.session import materialize


def connected_groups(links: DataFrame) -> DataFrame:
    """The group of every linked item: ``item`` and ``root``, the smallest item that links lead to.

    ``links`` has two columns of one orderable type; direction, repeats and self-links don't matter, and links with a
    null end are ignored. Each round hangs every item's larger neighbours, then its smaller ones, under the smallest
    (large-star and small-star), so chains shorten quickly and no group has to fit in one task. Each round is stored.
    """
    a, b = links.columns
    edges = materialize(links.select(F.greatest(a, b).alias("item"), F.least(a, b).alias("root")).filter(f"`{a}` <> `{b}`").distinct())
    while True:
        both = edges.unionByName(edges.select(F.col("root").alias("item"), F.col("item").alias("root")))
        lowest = both.groupBy("item").agg(F.min("root").alias("low")).select("item", F.least("item", "low").alias("low"))
        large = (both.filter("root > item").join(lowest, "item").select(F.col("root").alias("item"), F.col("low").alias("root")).distinct())
        large = materialize(large)
        under = large.groupBy("item").agg(F.min("root").alias("low"))
        hung = large.join(under, "item").filter("root <> low").select(F.col("root").alias("item"), F.col("low").alias("root"))
        after = materialize(hung.unionByName(under.withColumnRenamed("low", "root")).distinct())
        # Done when every item hangs under one root, and no root hangs under another item.
        roots = after.select(F.col("root").alias("item")).distinct()
        if after.groupBy("item").count().filter("count > 1").isEmpty() and after.join(roots, "item", "left_semi").isEmpty():
            return after.unionByName(roots.withColumn("root", F.col("item")))
        edges = after
