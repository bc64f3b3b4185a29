"""Nested entities: arrays of structs read, exploded, plucked and serialized."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def chain_id_from_url(url: Column | str) -> Column:
    """The integer in the last non-empty path segment of a URL, or null."""
    url = F.col(url) if isinstance(url, str) else url
    segment = F.regexp_extract(url, r"([^/]+)/*$", 1)
    return F.when(segment.rlike(r"^\d+$"), segment.try_cast("bigint"))


def entity_fields(entities: DataFrame) -> DataFrame:
    """Flat columns from nested fields and list positions, with collection sizes.

    Sizes are null for a null list (``size`` would give -1).
    """
    def size(c: str) -> Column:
        return F.when(F.col(c).isNotNull(), F.size(c)).cast("int")

    type_names = F.transform("types", lambda t: t["type"]["name"])
    return entities.select(
        "entity_id", "name", "height", "weight", type_names.alias("type_names"),
        F.get(F.col("types"), 0)["type"]["name"].alias("first_type"),
        size("types").alias("n_types"), size("abilities").alias("n_abilities"),
        size("stats").alias("n_stats"), size("moves").alias("n_moves"),
        chain_id_from_url(F.col("evolution_chain.url")).alias("chain_id"))


def explode_children(entities: DataFrame, array: str, fields: dict[str, str],
                     key: str = "entity_id") -> DataFrame:
    """One row per list element with its 0-based position; null or empty lists give none."""
    exploded = entities.select(key, F.posexplode(array).alias("pos", "_e"))
    return exploded.select(key, F.col("pos").cast("int"),
                           *[F.col(f"_e.{path}").alias(name) for name, path in fields.items()])


def entity_stats(entities: DataFrame) -> DataFrame:
    """One row per stat of every entity: position, name and base value."""
    return explode_children(entities, "stats", {"stat_name": "stat.name", "base_stat": "base_stat"})


def entity_abilities(entities: DataFrame) -> DataFrame:
    """One row per ability of every entity: position, name and whether it is hidden."""
    return explode_children(entities, "abilities",
                            {"ability_name": "ability.name", "is_hidden": "is_hidden"})


def entries_to_map(array: Column | str, key: str, value: str) -> Column:
    """A key-to-value map from a list of structs; the last duplicate key wins.

    Earlier duplicates are filtered out before ``map_from_entries`` (which
    rejects duplicates by default); entries with a null key are skipped,
    since a map key cannot be null. Null list gives null; empty gives empty.
    Each entry is compared with the ones after it, which suits short lists
    such as an entity's stats.
    """
    arr = F.col(array) if isinstance(array, str) else array
    keys = F.transform(arr, lambda e: F.struct(_path(e, key).alias("k"), _path(e, value).alias("v")))
    last_only = F.filter(keys, lambda e, i: e["k"].isNotNull() & ~F.exists(
        F.slice(keys, i + 2, F.greatest(F.size(keys), F.lit(1))), lambda o: o["k"] == e["k"]))
    return F.map_from_entries(last_only)


def _path(e: Column, path: str) -> Column:
    for part in path.split("."):
        e = e[part]
    return e


def entity_stat_map(entities: DataFrame) -> DataFrame:
    """Each entity's stat-name to base-value map, the last duplicate name winning."""
    return entities.select("entity_id", entries_to_map("stats", "stat.name", "base_stat").alias("stat_map"))


def pluck_where(array: Column | str, predicate, path: str) -> Column:
    """A field of every element matching ``predicate``, all matches in list order."""
    arr = F.col(array) if isinstance(array, str) else array
    return F.transform(F.filter(arr, predicate), lambda e: _path(e, path))


def hidden_abilities(entities: DataFrame) -> DataFrame:
    """Each entity's hidden ability names, every match in list order."""
    hidden = pluck_where("abilities", lambda a: F.coalesce(a["is_hidden"], F.lit(False)), "ability.name")
    return entities.select("entity_id", hidden.alias("hidden"))


def to_json_records(df: DataFrame, key: str | None = None, column: str = "json") -> DataFrame:
    """Each row as one JSON object text, nulls (also inside structs) written out."""
    body = F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"})
    return df.select(*([key] if key else []), body.alias(column))


def pluck(array: Column | str, path: str) -> Column:
    """One field of every element of an array of structs, in list order."""
    arr = F.col(array) if isinstance(array, str) else array
    return F.transform(arr, lambda e: _path(e, path))


def extract_paths(df: DataFrame, paths: dict[str, str], keep: list[str] | None = None) -> DataFrame:
    """Read nested fields into columns.

    A path like ``types[0].type.name`` addresses struct fields and list
    positions (0-based; out of range gives null). A path starting with
    ``$`` reads from a JSON text column named before it, as in
    ``body:$.items[0].id``.
    """
    cols = [F.col(k) for k in (keep or [])]
    for name, path in paths.items():
        if ":$" in path:
            column, json_path = path.split(":", 1)
            cols.append(F.get_json_object(column, json_path).alias(name))
            continue
        expr = None
        for part in path.split("."):
            field, _, rest = part.partition("[")
            expr = F.col(field) if expr is None else expr[field]
            while rest:
                idx, _, rest = rest.partition("]")
                expr = F.get(expr, int(idx))
                rest = rest.lstrip("[")
        cols.append(expr.alias(name))
    return df.select(*cols)


def collection_sizes(df: DataFrame, columns: list[str], keep: list[str] | None = None) -> DataFrame:
    """Element counts of array columns, or key counts of JSON-object text columns; null stays null."""
    cols = [F.col(k) for k in (keep or [])]
    types = dict(df.dtypes)
    for c in columns:
        if types[c].startswith("array") or types[c].startswith("map"):
            cols.append(F.when(F.col(c).isNotNull(), F.size(c)).alias(f"n_{c}"))
        else:
            cols.append(F.size(F.json_object_keys(c)).alias(f"n_{c}"))
    return df.select(*cols)
