"""A hierarchy of concepts from statements that one is a kind of another."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexigraph.operators.graph import concept_ancestors
from lexigraph.session import cut_lineage


def concept_groups(links: DataFrame, ancestors: DataFrame) -> DataFrame:
    """``id, group``: concepts that are ancestors of each other share a group, named by its
    smallest member."""
    back = ancestors.select(F.col("ancestor").alias("id"), F.col("id").alias("ancestor"))
    mutual = ancestors.join(back, ["id", "ancestor"], "left_semi").groupBy("id").agg(F.min("ancestor").alias("least"))
    ends = links.select(F.explode(F.array("src", "dst")).alias("id")).distinct()
    return ends.join(mutual, "id", "left").select("id", F.coalesce("least", "id").alias("group"))


def taxonomy(edges: DataFrame, relation: str = "is_a") -> tuple[DataFrame, DataFrame]:
    """The levels of the hierarchy, and the group of every concept.

    Levels are rows ``child, parent, child_size, parent_size, edges`` between groups: how
    many concepts each has and how many statements join them.  They form no cycle, and a
    statement that only skips a level is left out: one whose parent is also an ancestor of
    another parent of the child.
    """
    links = cut_lineage(edges.where(F.col("relation") == relation).select("src", "dst").distinct())
    ancestors = concept_ancestors(edges, relation).select("id", "ancestor")
    groups = cut_lineage(concept_groups(links, ancestors))
    child = groups.select(F.col("id").alias("src"), F.col("group").alias("child"))
    parent = groups.select(F.col("id").alias("dst"), F.col("group").alias("parent"))
    steps = links.join(child, "src").join(parent, "dst").where("child <> parent")
    steps = cut_lineage(steps.groupBy("child", "parent").agg(F.count("*").alias("edges")))

    names = groups.where("id = group").select("id")
    reach = ancestors.where("id <> ancestor").join(names, "id", "left_semi")
    reach = reach.join(names.withColumnRenamed("id", "ancestor"), "ancestor", "left_semi")
    skipping = steps.select("child", F.col("parent").alias("id")).join(reach, "id").select("child", F.col("ancestor").alias("parent"))
    levels = steps.join(skipping, ["child", "parent"], "left_anti")
    sizes = groups.groupBy("group").agg(F.count("*").alias("size"))
    for end in ("child", "parent"):
        levels = levels.join(sizes.select(F.col("group").alias(end), F.col("size").alias(f"{end}_size")), end)
    return levels.select("child", "parent", "child_size", "parent_size", "edges"), groups
