"""Queries over nested entities and their lineage trees."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vidlens.operators import nested, trees
from vidlens.session import read_table
from vidlens.sources.files import write_json_lines


def _creatures(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "creatures")


def _trees(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "lineage_trees")


def entity_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nested entity fields and list positions as flat columns, with collection sizes."""
    return nested.entity_fields(_creatures(spark, data_dir))


def entity_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per stat of every stored entity."""
    return nested.entity_stats(_creatures(spark, data_dir))


def entity_abilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per ability of every stored entity."""
    return nested.entity_abilities(_creatures(spark, data_dir))


def entity_stat_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored entity's stat map, the last duplicate name winning."""
    return nested.entity_stat_map(_creatures(spark, data_dir))


def hidden_abilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored entity's hidden ability names."""
    return nested.hidden_abilities(_creatures(spark, data_dir))


def entity_json_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored entity as one JSON object text, nulls written out."""
    return nested.to_json_records(_creatures(spark, data_dir), key="entity_id")


def export_entities_json(spark: SparkSession, data_dir: str, out_path: str) -> None:
    """Write every entity as line-delimited JSON, nulls written out."""
    write_json_lines(_creatures(spark, data_dir), out_path)


def tree_bfs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every lineage-tree node numbered level by level, left to right."""
    return trees.flatten_tree(trees.tree_nodes(_trees(spark, data_dir)), "bfs")


def tree_dfs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every lineage-tree node numbered in depth-first pre-order."""
    return trees.flatten_tree(trees.tree_nodes(_trees(spark, data_dir)), "dfs")


def tree_shape_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nodes, depth, leaves and widest branching of every lineage tree."""
    return trees.tree_shape(trees.tree_nodes(_trees(spark, data_dir)))


def entity_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each entity's lineage tree (matched by URL), its root and the entity's depth in it."""
    t = _trees(spark, data_dir)
    return trees.entity_lineage(_creatures(spark, data_dir), t, trees.tree_nodes(t))


# ---- DuckDB SQL stating what the queries above return, used by the tests -------

ENTITY_FIELDS_SQL = """
SELECT entity_id, name, height, weight, list_transform(types, lambda t: t."type".name) AS type_names,
       types[1]."type".name AS first_type,
       CAST(len(types) AS INTEGER) AS n_types, CAST(len(abilities) AS INTEGER) AS n_abilities,
       CAST(len(stats) AS INTEGER) AS n_stats, CAST(len(moves) AS INTEGER) AS n_moves,
       CASE WHEN regexp_full_match(regexp_extract(evolution_chain.url, '([^/]+)/*$', 1), '\\d+')
            THEN TRY_CAST(regexp_extract(evolution_chain.url, '([^/]+)/*$', 1) AS BIGINT) END AS chain_id
FROM creatures
"""

ENTITY_STAT_ROWS_SQL = """
SELECT entity_id, CAST(pos AS INTEGER) AS pos, s.stat.name AS stat_name, s.base_stat AS base_stat
FROM (SELECT entity_id, unnest(range(len(stats))) AS pos, unnest(stats) AS s FROM creatures)
"""

ENTITY_ABILITY_ROWS_SQL = """
SELECT entity_id, CAST(pos AS INTEGER) AS pos, a.ability.name AS ability_name, a.is_hidden AS is_hidden
FROM (SELECT entity_id, unnest(range(len(abilities))) AS pos, unnest(abilities) AS a FROM creatures)
"""

LAST_WINS_STAT_MAP_SQL = """
WITH e AS (SELECT entity_id, list_transform(stats, lambda s: {'k': s.stat.name, 'v': s.base_stat}) AS kv FROM creatures)
SELECT entity_id,
       CASE WHEN kv IS NULL THEN NULL ELSE map_from_entries(list_filter(kv, lambda x, i: x.k IS NOT NULL
            AND NOT list_contains(list_transform(kv[i + 1:], lambda o: o.k), x.k))) END AS stat_map
FROM e
"""

HIDDEN_ABILITY_NAMES_SQL = """
SELECT entity_id, list_transform(list_filter(abilities, lambda a: coalesce(a.is_hidden, false)),
                                 lambda a: a.ability.name) AS hidden
FROM creatures
"""

_TREE_NODES = """
RECURSIVE nodes(chain_id, node, depth, path) AS (
  SELECT chain_id, json_extract(body, '$.chain'), 0, CAST([] AS INTEGER[])
  FROM lineage_trees WHERE json_extract(body, '$.chain') IS NOT NULL
  UNION ALL
  SELECT n.chain_id, c.child, n.depth + 1, list_append(n.path, CAST(c.pos AS INTEGER))
  FROM nodes n, LATERAL (SELECT unnest(json_extract(n.node, '$.evolves_to[*]')) AS child,
                                unnest(range(CAST(coalesce(json_array_length(n.node, '$.evolves_to'), 0) AS BIGINT))) AS pos) c
),
flat AS (SELECT chain_id, json_extract_string(node, '$.species.name') AS name, CAST(depth AS INTEGER) AS depth,
                path, CAST(coalesce(json_array_length(node, '$.evolves_to'), 0) AS INTEGER) AS children
         FROM nodes)"""

TREE_BREADTH_FIRST_SQL = f"""
WITH {_TREE_NODES}
SELECT chain_id, CAST(row_number() OVER (PARTITION BY chain_id ORDER BY depth, path) AS INTEGER) AS order_no,
       name, depth, path
FROM flat
"""

TREE_PRE_ORDER_SQL = f"""
WITH {_TREE_NODES}
SELECT chain_id, CAST(row_number() OVER (PARTITION BY chain_id ORDER BY path) AS INTEGER) AS order_no,
       name, depth, path
FROM flat
"""

TREE_SHAPES_SQL = f"""
WITH {_TREE_NODES}
SELECT chain_id, CAST(count(*) AS INTEGER) AS nodes, CAST(max(depth) AS INTEGER) AS max_depth,
       CAST(count(*) FILTER (WHERE children = 0) AS INTEGER) AS leaves,
       CAST(max(children) AS INTEGER) AS max_children
FROM flat GROUP BY chain_id
"""

ENTITY_TREE_DEPTHS_SQL = f"""
WITH {_TREE_NODES},
m AS (SELECT c.entity_id, c.name, t.chain_id FROM creatures c JOIN lineage_trees t ON c.evolution_chain.url = t.url),
roots AS (SELECT chain_id, name AS root_name FROM flat WHERE depth = 0),
depths AS (SELECT chain_id, name, min(depth) AS depth FROM flat GROUP BY ALL)
SELECT m.entity_id, m.name, m.chain_id, r.root_name, CAST(d.depth AS INTEGER) AS depth
FROM m LEFT JOIN roots r ON r.chain_id = m.chain_id
       LEFT JOIN depths d ON d.chain_id = m.chain_id AND d.name = m.name
"""
