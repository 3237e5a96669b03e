"""Connected components of a large graph, by joins alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardrisk.llm.tables import written


def components(links: DataFrame) -> DataFrame:
    """Component of each linked node: (node, component), the smallest node of it.

    ``links`` has (a, b) in either order; repeats and links of a node to itself
    do no harm.  Alternates the two star steps: first every node's larger
    neighbours, then its smaller ones, are linked to the smallest node around
    it.  Links never grow in number, and the rounds grow with the logarithm of
    the longest chain.  Each round is written to the shared folder, so a lost
    executor costs no earlier round.  ``a`` and ``b`` must not be null.
    """
    links = written(links.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _stars(both, "b > a")
        small = _stars(large, None)
        links = written(small, "links")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if tuple(state) == before:
            break
        before = tuple(state)
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(roots)


def _stars(links: DataFrame, which: str | None) -> DataFrame:
    """Link the neighbours of each node ``a`` to the smallest node around it.

    With ``which``, only the neighbours it selects; else all, and ``a`` too.
    The smallest neighbour comes from a pre-aggregated table joined back, so a
    node with very many neighbours is never gathered in one task.
    """
    least = links.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("least"))
    joined = links.join(least, "a")
    if which:
        found = joined.where(which).select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        found = joined.select(F.col("b").alias("a"), F.col("least").alias("b")).unionAll(
            least.select("a", F.col("least").alias("b")))
    return found.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
