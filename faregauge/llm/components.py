"""Distributed connected components for graphs that are too large for one machine."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faregauge.llm.spread import spread_join
from faregauge.operators.frames import checkpoint_eagerly


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each `node` of the two-column `edges` with its `root`, the smallest node in its component.

    Each iteration points every node to the minimum of itself and its neighbours, then rewires edges to those targets.
    Paths shrink geometrically until every component is a star. No node's adjacency list is collected in one place.
    """
    edges = (
        edges.toDF("a", "b")
        .filter(F.col("a") != F.col("b"))
        .select(_edge("a", "b").alias("edge"))
        .select("edge.*")
    )
    while True:
        endpoints = edges.select(
            F.inline(
                F.array(
                    _endpoint("high", points_down=True),
                    _endpoint("low", points_down=False),
                )
            ),
            F.col("low"),
        )
        nodes = checkpoint_eagerly(
            endpoints.groupBy("node").agg(
                F.min("low").alias("root"),
                F.count("*").alias("degree"),
                F.count_if("points_down").alias("n_lower"),
            )
        )
        if nodes.filter((F.col("n_lower") > 0) & (F.col("degree") > 1)).isEmpty():
            return nodes.select("node", "root")
        for endpoint in ("high", "low"):
            roots = nodes.select(
                F.col("node").alias(endpoint),
                F.col("root").alias(f"{endpoint}_root"),
                "degree",
            )
            edges = spread_join(edges, roots, endpoint, "degree").drop("degree")
        # The edge to a node's smallest neighbour keeps the node connected. Its other edges move to that neighbour.
        new_source = F.when(
            F.col("low") == F.col("high_root"), F.col("high")
        ).otherwise(F.col("high_root"))
        rewired_edges = edges.select(
            _edge(new_source, "low_root").alias("edge")
        ).select("edge.*")
        edges = checkpoint_eagerly(
            rewired_edges.filter(F.col("high") != F.col("low")).distinct()
        )


def _edge(src: Column | str, dst: Column | str) -> Column:
    return F.struct(F.greatest(src, dst).alias("high"), F.least(src, dst).alias("low"))


def _endpoint(node_col: str, points_down: bool) -> Column:
    return F.struct(
        F.col(node_col).alias("node"), F.lit(points_down).alias("points_down")
    )
