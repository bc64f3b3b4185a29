"""Connected components of a large graph, without bringing any of it to the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vidlens.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` for every node of ``links`` (columns ``a`` and ``b``, any sortable type).

    The root is some node of the component, the same for all of it. Every round maps each node to
    its smallest neighbour and contracts the graph, so a chain shrinks by a constant factor a
    round. Self-links and repeated links are harmless; a null end is ignored. Each round's tables
    are written to the shared folder, so a lost executor repeats one round at most.
    """
    links = links.where(F.col("a").isNotNull() & F.col("b").isNotNull())
    roots = None
    while True:
        both = links.select("a", "b").union(links.select(F.col("b"), F.col("a")))
        step = materialize(both.groupBy(F.col("a").alias("node")).agg(F.least("a", F.min("b")).alias("root")), "components")
        if roots is None:
            roots = step
        else:
            further = step.select(F.col("node").alias("root"), F.col("root").alias("next"))
            roots = materialize(roots.join(further, "root", "left").select("node", F.coalesce("next", "root").alias("root")), "components")
        to_a, to_b = (step.select(F.col("node").alias(end), F.col("root").alias(f"{end}_root")) for end in "ab")
        links = materialize(links.join(to_a, "a").join(to_b, "b").where("a_root <> b_root")
                            .select(F.col("a_root").alias("a"), F.col("b_root").alias("b")).distinct(), "components")
        if links.isEmpty():
            return roots
