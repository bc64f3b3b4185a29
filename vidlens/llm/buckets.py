"""Links between texts that share buckets, without pairing all texts of a bucket."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vidlens.operators.components import connected_components
from vidlens.session import materialize

LEADER = {"content": "leader", "size": "leader_size", "most": "leader_most"}


def with_both_ends(pairs: DataFrame, contents: DataFrame) -> DataFrame:
    """``pairs`` (``a``, ``b``) with ``row_a`` and ``row_b``: the other columns of ``contents`` for both ends.

    Only rows that occur in a pair are moved, so that few pairs cost little beside many contents.
    """
    row = F.struct(*(c for c in contents.columns if c != "content"))

    def side(end: str) -> DataFrame:
        needed = contents.join(pairs.select(F.col(end).alias("content")), "content", "left_semi")
        return needed.select(F.col("content").alias(end), row.alias(f"row_{end}"))

    return pairs.join(side("a"), "a").join(side("b"), "b")


def links_within(buckets: DataFrame, checker: Callable[[DataFrame], Callable[[DataFrame], DataFrame]]) -> DataFrame:
    """Links (``a``, ``b``) that connect all linked members of each bucket, directly or through others.

    ``buckets`` has ``content`` and ``bucket``. ``checker`` is given the contents that share a bucket with
    others, and returns the function that keeps those of given pairs (``a``, ``b``) that are linked. A bucket can hold
    a third of all contents, so its members are compared with one leader. Members outside the leader's
    component then lead in turn, against members of other components only, a few at first and eight times as
    many each round, until no bucket has two components that were not compared.

    Where ``buckets`` also has ``size`` and ``most``, it tells which members can be linked at all: those whose size is at
    most the other's ``most`` in that bucket. Only such pairs are made, so that members which are merely
    alike do not all meet each other.
    """
    if "most" not in buckets.columns:
        buckets = buckets.select("content", "bucket", F.lit(0).alias("size"), F.lit(0).alias("most"))
    # Most buckets have one member. They are left out before any content moves.
    shared = materialize(buckets.groupBy("bucket").agg(F.count("*").alias("members")).where("members > 1"), "shared-buckets")
    inside = buckets.join(shared, "bucket")
    # The member that allows for the most difference has the fewest changes of its own, so most others are linked with it.
    first = F.min_by(F.struct("content", "size", "most"), F.struct(F.col("size") - F.col("most"), F.xxhash64("content"))).alias("first")
    leaders = inside.groupBy("bucket").agg(first).select("bucket", *(F.col(f"first.{c}").alias(n) for c, n in LEADER.items()))
    members = materialize(inside.join(leaders, "bucket"), "bucket-members")
    can_link = (F.col("size") <= F.col("leader_most")) & (F.col("leader_size") <= F.col("most"))
    linked = checker(members.select("content").distinct())
    pairs = members.where("content <> leader").where(can_link).select(F.least("content", "leader").alias("a"), F.greatest("content", "leader").alias("b"))
    links = materialize(linked(materialize(pairs.distinct(), "pairs")), "links")
    # A member leads in the first round whose reach is above its place. Places depend on the content
    # alone, so a large group that shares many buckets has the same few leaders in all of them.
    place = (F.xxhash64(F.lit(1), "content").bitwiseAND(F.lit((1 << 30) - 1)) / float(1 << 30)) * F.col("members")
    done, reach = 0, 4
    while True:
        roots = connected_components(links)
        named = (members.join(roots.withColumnRenamed("node", "content"), "content", "left")
                 .select("bucket", "content", "size", "most", "members", "leader", F.coalesce("root", "content").alias("root")))
        homes = named.where("content = leader").select("bucket", F.col("root").alias("home"))
        strays = named.where("content <> leader").join(homes, "bucket").where("root <> home")
        strays = materialize(strays.select("bucket", "content", "size", "most", "root", place.alias("place")), "strays")
        left = strays.where(F.col("place") >= done)
        if left.isEmpty():
            return links
        turn = left.where(F.col("place") < reach).select("bucket", F.col("root").alias("lead_root"), *(F.col(c).alias(n) for c, n in LEADER.items()))
        pairs = (named.where("content <> leader").drop("leader").join(turn, "bucket").where("root <> lead_root").where(can_link)
                 .select(F.least("content", "leader").alias("a"), F.greatest("content", "leader").alias("b")).distinct())
        links = materialize(links.union(linked(materialize(pairs, "pairs"))), "links")
        done, reach = reach, reach * 8
