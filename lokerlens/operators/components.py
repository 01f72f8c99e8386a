"""Connected components using alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count never
grows, and the number of iterations is logarithmic in component size, regardless of diameter.
Adjacency lists are never collected: each step is an aggregation and a join.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, greatest, least, when

from lokerlens.operators.joins import look_up
from lokerlens.session import materialize


def connected_components(pairs: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return (node, component) for each linked node, using the minimum node as the component ID.

    The minimum nodes themselves are omitted. Pairs with a null endpoint are ignored.
    """
    edges = materialize(
        pairs.filter(col(src_col) != col(dst_col))
        .select(
            greatest(src_col, dst_col).alias("high"),
            least(src_col, dst_col).alias("low"),
        )
        .distinct()
    )
    while not _is_star_forest(edges):
        edges = materialize(_small_star(materialize(_large_star(edges))))
    return edges.toDF("node", "component")


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("high", "low")
    return look_up(edges, min_neighbours, ["low"], "left").select(
        "high", coalesce("lowest", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    new_high = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    return (
        look_up(edges, _min_neighbours(edges), ["high"])
        .select(new_high.alias("high"), col("lowest").alias("low"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    nodes = edges.unpivot([], ["high", "low"], "end", "node")
    is_invalid = bool_or(col("end") == "high") & (count("*") > 1)
    return (
        nodes.groupBy("node")
        .agg(is_invalid.alias("is_tangled"))
        .filter("is_tangled")
        .isEmpty()
    )
