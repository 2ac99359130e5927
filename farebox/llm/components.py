"""Connected components using alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.llm.tasks import ScratchStorage


def find_connected_components(
    pairs_df: DataFrame, scratch: ScratchStorage
) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its ``root``, the largest node id in its component.

    Roots have no row of their own. The number of iterations is logarithmic in component size. Neighbours are reduced
    to a maximum before each shuffle and never collected into a list, so there is no limit on node degree.
    """
    src, dst = pairs_df.columns
    edges_df = pairs_df.select(
        F.least(src, dst).alias("node"), F.greatest(src, dst).alias("root")
    ).filter("node < root")
    while True:
        edges_df = scratch.store(edges_df.distinct())
        endpoints_df = edges_df.select(
            F.explode(F.array("node", "root")).alias("end"), "root"
        )
        node_stats_df = scratch.store(
            endpoints_df.groupBy("end").agg(
                F.max("root").alias("top"), F.count("*").alias("degree")
            )
        )
        if node_stats_df.filter("end < top AND degree > 1").isEmpty():
            return edges_df
        large_star_df = edges_df.join(
            node_stats_df, F.col("root") == F.col("end")
        ).select("node", F.col("top").alias("root"))
        max_roots_df = scratch.store(
            large_star_df.groupBy("node").agg(F.max("root").alias("top"))
        )
        relinked_node = F.when(F.col("root") < F.col("top"), F.col("root")).otherwise(
            F.col("node")
        )
        edges_df = large_star_df.join(max_roots_df, "node").select(
            relinked_node.alias("node"), F.col("top").alias("root")
        )
