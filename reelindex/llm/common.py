"""Helpers shared by the operators: words, staged tables, connected components."""

from __future__ import annotations

from typing import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import dropped, staged


def words(text: Column) -> Column:
    """The words of a text: runs of anything but ASCII white space."""
    return F.array_remove(F.split(text, r"[ \x09-\x0D]+"), "")


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body names it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def components(links: DataFrame) -> DataFrame:
    """``node, component`` of every linked node; a component is its smallest node.

    ``links`` has two columns ``a, b`` of one orderable type. Union-find is
    done by alternating star contractions: every node hands its larger, then
    its smaller neighbours to the smallest node it knows, until the links are
    stars. The number of rounds grows with the logarithm of the longest chain,
    and no neighbour list is ever gathered.
    """
    def smallest(edges: DataFrame, key: str, other: str) -> DataFrame:
        return edges.groupBy(F.col(key).alias("u")).agg(
            F.least(F.min(other), F.col("u")).alias("m"))

    edges = staged(links.where("a is not null and b is not null and a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = both.join(smallest(both, "a", "b"), F.col("a") == F.col("u")).where(
            "b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = large.where("a <> b").distinct()
        low = smallest(large, "a", "b")
        earlier = edges
        small = large.join(low, F.col("a") == F.col("u"))
        edges = staged(small.select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(
            low.select(F.col("u").alias("a"), F.col("m").alias("b"))).where(
            "a <> b").distinct(), "links")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        dropped(earlier)
        if state == before:
            break
        before = state
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
