"""Connected groups: components of any links, and station ids linked through shared names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """node and component (its smallest node) for every node of the links' two columns.

    Each round re-attaches every node's larger neighbours, then its smaller ones, to the
    smallest node it knows. That keeps components connected, never adds links and ends when
    each component is a star around its smallest node; chains shrink by a factor each round,
    so long ones need few. A round is checkpointed, so lineage stays short. Links with a null
    end are left out, and a node linked only to itself is a component of its own.
    """
    one, other = links.columns
    ends = links.select(F.col(one).alias("a"), F.col(other).alias("b")).where("a is not null and b is not null")
    ends = ends.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct().checkpoint()
    alone = ends.where("u = v").select("u", "v")
    edges, before = ends.where("u > v"), None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        larger = both.where("v > u").join(lowest, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        lowest = larger.groupBy("u").agg(F.min("v").alias("m"))
        smaller = larger.join(lowest, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = smaller.unionByName(lowest.select("u", F.col("m").alias("v"))).distinct().checkpoint()
        state = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first()
        if state == before:
            break
        before = state
    roots = edges.select(F.col("v").alias("u"), "v")
    return (
        edges.unionByName(roots).unionByName(alone).groupBy("u").agg(F.min("v").alias("component"))
        .withColumnRenamed("u", "node")
    )


def identity_groups(stations: DataFrame) -> DataFrame:
    """stn_id, group_id, group_size and names for every distinct catalogue id.

    Ids that share a non-empty name belong together, directly or in chains; a group carries
    its smallest id. Each name links its ids to the smallest of them, so a name shared by
    many ids adds one link per id.
    """
    ids = stations.select("stn_id").distinct()
    named = stations.where(F.col("name") != "").select("stn_id", "name").distinct()
    first = named.groupBy("name").agg(F.min("stn_id").alias("first_id"))
    groups = connected_components(named.join(first, "name").select("stn_id", "first_id"))
    labels = ids.join(groups, ids["stn_id"] == groups["node"], "left").select(
        "stn_id", F.coalesce("component", "stn_id").alias("label")
    )
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    names = named.join(labels, "stn_id").groupBy("label").agg(F.countDistinct("name").alias("names"))
    return (
        labels.join(sizes, "label")
        .join(names, "label", "left")
        .select(
            "stn_id",
            F.col("label").alias("group_id"),
            "group_size",
            F.coalesce("names", F.lit(0)).cast("long").alias("names"),
        )
    )
