"""Lineage trees held as JSON text: flattened to one row per node.

Spark has no recursive type, so a tree is expanded one level at a time:
each node is parsed with the schema ``species, evolves_to array<string>``,
which keeps the children as JSON text, and ``posexplode`` turns them into
the next level, carrying the path of child positions from the root. The
loop runs until a level is empty, so trees of any depth and width are fully
listed. Every few levels the frontier is written once under the shared
checkpoint folder, which keeps each level's plan short and makes recomputation
after a lost executor cheap.

Order numbers come from sorting by path: arrays compare element by element
as numbers and a prefix sorts first, which is exactly pre-order (depth
first); ordering by depth and then path gives breadth-first order. The nodes of
all trees are sorted by range, so no task has to hold a whole tree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vidlens.operators.ranks import number_rows
from vidlens.schemas import TREE_NODE
from vidlens.session import materialize


def tree_nodes(trees: DataFrame, key: str = "chain_id", body: str = "body",
               root_path: str = "$.chain", cut_every: int = 2) -> DataFrame:
    """One row per node: key, name, depth, path (array<int>) and its number of children.

    Every ``cut_every`` levels the frontier is written once under the shared
    checkpoint folder and probed for emptiness, so plans stay short and no
    probe recomputes the levels above it.
    """
    level = trees.select(key, F.get_json_object(body, root_path).alias("_node"),
                         F.lit(0).alias("depth"), F.array().cast("array<int>").alias("path"))
    level = level.where(F.col("_node").isNotNull())
    levels = []
    while True:
        parsed = level.select(key, "depth", "path", F.from_json("_node", TREE_NODE).alias("_n"))
        if len(levels) % cut_every == 0:
            # Only written levels are probed, so no probe recomputes the levels above it.
            # An empty level in between adds no rows, and the next written level is empty too.
            parsed = materialize(parsed, "tree-level")
            if parsed.isEmpty():
                break
        levels.append(parsed.select(key, F.col("_n.species.name").alias("name"), "depth", "path",
                                    F.coalesce(F.size("_n.evolves_to"), F.lit(0)).alias("children")))
        level = parsed.select(key, F.posexplode("_n.evolves_to").alias("_pos", "_node"),
                              (F.col("depth") + 1).alias("depth"), "path")
        level = level.select(key, "_node", "depth",
                             F.concat("path", F.array(F.col("_pos").cast("int"))).alias("path"))
    if not levels:
        return trees.sparkSession.createDataFrame(
            [], f"{key} bigint, name string, depth int, path array<int>, children int")
    out = levels[0]
    for lv in levels[1:]:
        out = out.unionByName(lv)
    return out.select(key, "name", F.col("depth").cast("int"), "path", F.col("children").cast("int"))


def flatten_tree(nodes: DataFrame, order: str = "bfs", key: str = "chain_id") -> DataFrame:
    """Number each tree's nodes breadth-first (``bfs``) or in depth-first pre-order (``dfs``)."""
    if order == "bfs":
        sort = [F.col("depth"), F.col("path")]
    elif order == "dfs":
        sort = [F.col("path")]
    else:
        raise ValueError(f"unknown order: {order}")
    numbered = number_rows(nodes.select(key, "name", "depth", "path"), sort, "order_no", by=[key])
    return numbered.select(key, F.col("order_no").cast("int"), "name", "depth", "path")


def tree_shape(nodes: DataFrame, key: str = "chain_id") -> DataFrame:
    """Nodes, maximum depth, leaves and widest branching per tree."""
    return nodes.groupBy(key).agg(
        F.count(F.lit(1)).cast("int").alias("nodes"), F.max("depth").cast("int").alias("max_depth"),
        F.count_if(F.col("children") == 0).cast("int").alias("leaves"),
        F.max("children").cast("int").alias("max_children"))


def entity_lineage(entities: DataFrame, trees: DataFrame, nodes: DataFrame,
                   key: str = "chain_id") -> DataFrame:
    """Each entity's tree (matched by URL), the root's name and its smallest depth there."""
    matched = entities.select("entity_id", "name", F.col("evolution_chain.url").alias("_url")).join(
        trees.select(key, F.col("url").alias("_url")), on="_url")
    roots = nodes.where(F.col("depth") == 0).select(key, F.col("name").alias("root_name"))
    depths = nodes.groupBy(key, "name").agg(F.min("depth").alias("depth"))
    out = matched.join(roots, on=key, how="left").join(depths, on=[key, "name"], how="left")
    return out.select("entity_id", "name", key, "root_name", F.col("depth").cast("int"))
