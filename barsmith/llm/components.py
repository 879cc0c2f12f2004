"""Connected components using small-star steps, each followed by pointer jumping.

See Kiveris et al., "Connected Components in MapReduce and Beyond", SoCC 2014. Neighbourhoods are
only aggregated to their minimum and joined back, so the edges of a high-degree vertex stay
distributed across partitions.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    greatest,
    isnotnull,
    least,
    when,
)

from barsmith.operators.skew import (
    reduce_output_partitions,
    materialize_join_side,
    lookup_join,
)
from barsmith.session import materialize, materialize_with_metrics


def connected_components(pairs: DataFrame) -> DataFrame:
    """Return the smallest id reachable from each ``doc_id`` as its ``component_id``.

    ``pairs`` is an edge list with two id columns. The smallest id in each component gets no row, so
    the result is itself an edge list with the same components.
    """
    id_cols = pairs.columns
    edges = pairs.select(greatest(*id_cols).alias("high"), least(*id_cols).alias("low"))
    edges = materialize(
        reduce_output_partitions(edges.where(col("high") != col("low")).distinct())
    )
    while True:
        contracted = reduce_output_partitions(_contract_edges(edges))
        edges, metrics = materialize_with_metrics(contracted, moved=count_if("moved"))
        if not metrics["moved"]:
            return edges.drop("moved").toDF("doc_id", "component_id")


def _contract_edges(edges: DataFrame) -> DataFrame:
    """Link each vertex and its lower neighbours to its grandparent, falling back to its parent."""
    parents = materialize_join_side(
        edges.groupBy("high").agg(F.min("low").alias("parent"))
    )
    grandparents = parents._replace(rows=parents.rows.toDF("parent", "grandparent"))
    joined = lookup_join(
        lookup_join(edges, parents, ["high"], "inner"), grandparents, ["parent"]
    )
    is_parent_edge = col("low") == col("parent")
    return joined.groupBy(
        when(is_parent_edge, col("high")).otherwise(col("low")).alias("high"),
        coalesce("grandparent", "parent").alias("low"),
    ).agg(bool_or(~is_parent_edge | isnotnull("grandparent")).alias("moved"))
