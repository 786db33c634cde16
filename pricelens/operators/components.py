"""Connected components of a link table, by stars that shrink in a few joins."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.sources.tables import settle


def _only_stars(edges: DataFrame) -> bool:
    """Whether every node either has exactly one smaller neighbour or only larger ones."""
    ends = edges.select(F.col("hi").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).union(
        edges.select("lo", F.lit(0), F.lit(1))
    )
    counts = ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return counts.where("up > 1 or (up = 1 and down = 1)").isEmpty()


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``; a component is named by its smallest node.

    Each step hangs the larger neighbours of every node onto its smallest
    neighbour, then does the same with the smaller ones.  The number of links
    never grows and chains halve, so a few steps leave one star per component.
    Links with a null end and links of a node with itself say nothing and are
    left out.
    """
    edges = settle(
        links.select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo"), (F.col("a") < F.col("b")).alias("up"))
        .where(F.col("up").isNotNull() & (F.col("hi") != F.col("lo"))).select("hi", "lo").distinct(),
        "component-links",
    )
    while not _only_stars(edges):
        both = edges.union(edges.select("lo", "hi")).toDF("u", "v")
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        larger = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = larger.groupBy("u").agg(F.min("v").alias("m"))
        smaller = larger.join(least, "u").where("v != m").select(F.col("v").alias("hi"), F.col("m").alias("lo"))
        edges = settle(smaller.union(least.select("u", "m")).distinct(), "component-links")
    return edges.toDF("node", "component").union(edges.select("lo", "lo").distinct())


def smallest_reachable(n: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """For each of ``n`` nodes the smallest node that the links ``i - j`` lead to."""
    label = np.arange(n)
    while True:
        new = label.copy()
        np.minimum.at(new, i, label[j])
        np.minimum.at(new, j, label[i])
        new = new[new]
        if (new == label).all():
            return label
        label = new
