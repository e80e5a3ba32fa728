"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.rows import materialize_aggregates
from tillroll.sources.workspace import materialize


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Compute connected components from a two-column edge list of numeric node IDs.

    Returns one `(node, root)` row per non-root node, where the root is the smallest node in the component.
    Iterates until the graph is a star forest, which takes a number of passes logarithmic in the longest path.
    Each pass is materialized to the shared directory, and no step builds adjacency lists.
    """
    edges_df = _materialize_edges(
        edges_df.select(
            F.greatest(*edges_df.columns).alias("node"),
            F.least(*edges_df.columns).alias("root"),
        )
    )
    while not _is_star_forest(edges_df):
        edges_df = _large_star(_small_star(edges_df))
    return edges_df


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    joined_df = edges_df.join(_min_root_per_node(edges_df), "node")
    return _materialize_edges(
        joined_df.select(
            F.explode(F.array("node", "root")).alias("node"),
            F.col("lowest").alias("root"),
        )
    )


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to its smallest neighbour."""
    joined_df = edges_df.join(
        _min_root_per_node(edges_df).withColumnRenamed("node", "root"), "root", "left"
    )
    return _materialize_edges(
        joined_df.select("node", F.coalesce("lowest", "root").alias("root"))
    )


def _min_root_per_node(edges_df: DataFrame) -> DataFrame:
    return materialize_aggregates(edges_df, ["node"], F.min("root").alias("lowest"))


def _materialize_edges(edges_df: DataFrame) -> DataFrame:
    return materialize(edges_df.where("node != root").distinct(), "components")


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every non-root node has degree 1."""
    endpoints_df = edges_df.select(
        F.posexplode(F.array("root", "node")).alias("has_root", "end")
    )
    degrees_df = endpoints_df.groupBy("end").agg(
        F.max("has_root").alias("has_root"), F.count("*").alias("degree")
    )
    return degrees_df.where("has_root = 1 AND degree > 1").isEmpty()
