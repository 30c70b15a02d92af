"""Connected components of a link table too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textlens.session import write_table


def _signature(links: DataFrame) -> tuple:
    row = links.agg(F.count("*"), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))).first()
    return tuple(row)


def _star(links: DataFrame, centres: DataFrame) -> DataFrame:
    """Each neighbour with the centre that its hub found.

    The centres are written first: the join then has plain shuffles on both
    sides, so Spark broadcasts a small side by its real size and splits the
    partition of a hub with very many links.
    """
    found = write_table(centres, "component_centres")
    return links.join(found, "hub").select(F.col("near").alias("src"), F.col("centre").alias("dst"))


def components(links: DataFrame, left: str, right: str) -> DataFrame:
    """The component of every node that has a link: ``node, component``.

    A component is named by its smallest node. Nodes can be of any type that
    Spark can order. Links with a null end or from a node to itself are ignored.

    Alternates two steps until no link changes: every node points its larger
    neighbours at its smallest neighbour, then its smaller ones. Each pass
    writes one row per node and link left, so no task holds a whole component,
    and a lost executor costs a read of the last pass.
    """
    ends = links.select(F.col(left).alias("x"), F.col(right).alias("y")).where("x <> y")
    stars = write_table(ends.select(F.greatest("x", "y").alias("src"), F.least("x", "y").alias("dst"))
                        .distinct(), "component_links")
    before, now = None, _signature(stars)
    while now != before and now[0]:
        both = (stars.select(F.col("src").alias("hub"), F.col("dst").alias("near"))
                .union(stars.select("dst", "src")))
        centres = both.groupBy("hub").agg(F.least("hub", F.min("near")).alias("centre"))
        wide = write_table(_star(both.where("near > hub"), centres).distinct(), "component_links")

        down = wide.select(F.col("src").alias("hub"), F.col("dst").alias("near"))
        centres = down.groupBy("hub").agg(F.min("near").alias("centre"))
        near = _star(down, centres).union(centres.select("hub", "centre")).where("src <> dst")
        stars = write_table(near.distinct(), "component_links")
        before, now = now, _signature(stars)
    return (stars.select(F.col("src").alias("node"), F.col("dst").alias("component"))
            .union(stars.select("dst", "dst").distinct()))
