"""Nested entities and lineage trees on small hand-written records."""

from __future__ import annotations

import json

from vidlens.operators import nested, trees

ENTITY = ("entity_id bigint, name string, height bigint, weight bigint, "
          "types array<struct<slot:int, type:struct<name:string>>>, "
          "abilities array<struct<is_hidden:boolean, ability:struct<name:string>>>, "
          "stats array<struct<base_stat:bigint, stat:struct<name:string>>>, "
          "moves array<struct<move:struct<name:string>>>, evolution_chain struct<url:string>")


def _entities(spark):
    rows = [
        (1, "alpha", 10, 100, [(1, ("fire",)), (2, ("air",))], [(False, ("x",)), (True, ("h1",)), (True, ("h2",))],
         [(10, ("hp",)), (20, ("atk",)), (30, ("hp",))], [(("m",),)], ("https://api.test/v2/evolution-chain/7/",)),
        (2, "BETA", None, 50, [], [(False, ("y",))], None, [], ("https://api.test/v2/evolution-chain/x/",)),
        (3, "gamma", 5, 5, [(1, ("rock",))], [], [], [], ("https://api.test/v2/evolution-chain/12",)),
    ]
    return spark.createDataFrame(rows, ENTITY)


def test_fields_sizes_and_chain_ids(spark):
    got = {r.entity_id: r for r in nested.entity_fields(_entities(spark)).collect()}
    assert got[1].type_names == ["fire", "air"] and got[1].first_type == "fire"
    assert (got[1].n_types, got[1].n_abilities, got[1].n_stats, got[1].n_moves) == (2, 3, 3, 1)
    assert got[2].first_type is None and got[2].n_stats is None and got[2].n_types == 0
    assert (got[1].chain_id, got[2].chain_id, got[3].chain_id) == (7, None, 12)


def test_exploded_children_keep_positions_and_duplicates(spark):
    stats = nested.entity_stats(_entities(spark)).orderBy("entity_id", "pos").collect()
    assert [(r.entity_id, r.pos, r.stat_name, r.base_stat) for r in stats] == [
        (1, 0, "hp", 10), (1, 1, "atk", 20), (1, 2, "hp", 30)]


def test_stat_map_last_duplicate_wins(spark):
    got = {r.entity_id: r.stat_map for r in nested.entity_stat_map(_entities(spark)).collect()}
    assert got[1] == {"hp": 30, "atk": 20} and got[2] is None and got[3] == {}


def test_hidden_abilities_all_matches_in_order(spark):
    got = {r.entity_id: r.hidden for r in nested.hidden_abilities(_entities(spark)).collect()}
    assert got == {1: ["h1", "h2"], 2: [], 3: []}


def test_json_export_writes_nulls(spark):
    got = {r.entity_id: json.loads(r.json) for r in nested.to_json_records(_entities(spark), key="entity_id").collect()}
    assert got[2]["height"] is None and got[2]["stats"] is None and "stats" in got[2]
    assert got[1]["types"][1] == {"slot": 2, "type": {"name": "air"}}


def _node(name, children=()):
    return {"species": {"name": name, "url": f"https://api.test/species/{name}/"},
            "evolves_to": list(children), "is_baby": False}


def _trees(spark):
    branching = _node("a", [_node("b", [_node("d")]), _node("c")])
    wide = _node("root", [_node(f"k{i}") for i in range(12)])
    lone = _node("solo")
    deep = _node("l0")
    cur = deep
    for i in range(1, 9):
        child = _node(f"l{i}")
        cur["evolves_to"] = [child]
        cur = child
    rows = [(1, "u1", json.dumps({"id": 1, "chain": branching})), (2, "u2", json.dumps({"chain": wide})),
            (3, "u3", json.dumps({"chain": lone})), (4, "u4", json.dumps({"chain": deep}))]
    return spark.createDataFrame(rows, "chain_id bigint, url string, body string")


def test_breadth_and_depth_first_orders(spark):
    nodes = trees.tree_nodes(_trees(spark))
    bfs = [r.name for r in trees.flatten_tree(nodes, "bfs").where("chain_id = 1").orderBy("order_no").collect()]
    dfs = [r.name for r in trees.flatten_tree(nodes, "dfs").where("chain_id = 1").orderBy("order_no").collect()]
    assert bfs == ["a", "b", "c", "d"] and dfs == ["a", "b", "d", "c"]
    wide = [r.name for r in trees.flatten_tree(nodes, "dfs").where("chain_id = 2").orderBy("order_no").collect()]
    assert wide == ["root"] + [f"k{i}" for i in range(12)]


def test_shapes(spark):
    shape = {r.chain_id: (r.nodes, r.max_depth, r.leaves, r.max_children)
             for r in trees.tree_shape(trees.tree_nodes(_trees(spark))).collect()}
    assert shape == {1: (4, 2, 2, 2), 2: (13, 1, 12, 12), 3: (1, 0, 1, 0), 4: (9, 8, 1, 1)}
