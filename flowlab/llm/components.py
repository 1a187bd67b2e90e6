"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import stored


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """The smallest reachable id of every id in `links`, as rows (id, component).

    Alternates two star operations until nothing changes: every id hands its
    larger neighbours, then its smaller ones, to the smallest id it knows.  The
    graph stays as large as its links, an id with very many neighbours is
    reduced before the shuffle, and the number of steps grows with the logarithm
    of the longest path.  Null ids and loops are ignored; an id that has only
    itself as a neighbour isn't returned.
    """
    edges = stored(
        links.select(F.greatest(left, right).alias("u"), F.least(left, right).alias("v"))
        .where(F.col(left).isNotNull() & F.col(right).isNotNull() & (F.col(left) != F.col(right)))
        .distinct(),
        "component-links",
    )
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        edges = _to_smallest(both, F.col("v") > F.col("u"))
        edges = stored(_to_smallest(edges, F.lit(True), keep_centre=True), "component-stars")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v") % 1_000_003)).first()
        if now == before:
            return edges.select(F.col("u").alias("id"), F.col("v").alias("component")).unionByName(
                edges.select(F.col("v").alias("id"), F.col("v").alias("component")).distinct())
        before = now


def _to_smallest(edges: DataFrame, moved: F.Column, keep_centre: bool = False) -> DataFrame:
    """Link the `moved` neighbours of every u with the smallest id among u and its neighbours."""
    smallest = edges.groupBy("u").agg(F.min("v").alias("v")).select("u", F.least("u", "v").alias("m"))
    out = edges.join(smallest, "u").where(moved).select(F.col("v").alias("a"), "m")
    if keep_centre:
        out = out.unionByName(smallest.select(F.col("u").alias("a"), "m"))
    return (out.where(F.col("a") != F.col("m"))
            .select(F.greatest("a", "m").alias("u"), F.least("a", "m").alias("v")).distinct())
