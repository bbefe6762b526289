"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each iteration merges every vertex towards its lowest-hash neighbour and drops the resulting self-loops.
The graph shrinks by a constant factor per iteration regardless of its shape, so even a long chain needs
a logarithmic number of iterations, and the total cost is little more than that of the first. Vertex
hashes are stable across iterations, so a star of any size contracts in two. Only aggregations and lookup
joins are used; no component or neighbourhood is ever collected into a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from starmart.operators.rows import with_columns, aggregate_by
from starmart.operators.skew import lookup_join
from starmart.sources.scratch import scratch_folder


def _relabel_vertices(df: DataFrame, column: str, mapping_df: DataFrame) -> DataFrame:
    """Replace the vertices in ``column`` with their targets in ``mapping_df``, keeping unmapped vertices."""
    joined_df = lookup_join(df, mapping_df.toDF(column, "_moved_to"), column)
    return with_columns(joined_df, **{column: f"coalesce(_moved_to, {column})"}).drop(
        "_moved_to"
    )


def _find_merge_targets(edges: DataFrame) -> DataFrame:
    """Map each vertex to its merge ``target`` by following the lowest-hash neighbour for up to two hops."""
    endpoints_df = edges.selectExpr(
        "explode(array(a, b)) AS vertex",
        "if(xxhash64(a) < xxhash64(b), a, b) AS lower_end",
    )
    one_hop_df = aggregate_by(
        endpoints_df, "vertex", target="min_by(lower_end, xxhash64(lower_end))"
    )
    return _relabel_vertices(one_hop_df, "target", one_hop_df)


def _checkpoint_distinct_edges(edges: DataFrame, path: str) -> DataFrame:
    """Drop self-loops and duplicate edges, then checkpoint so the next iteration reads a table of known size."""
    edges.filter("a <> b").selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b"
    ).distinct().write.parquet(path)
    return edges.sparkSession.read.schema(edges.select("a", "b").schema).parquet(path)


def connected_components(df: DataFrame, vertex_col: str, edges: DataFrame) -> DataFrame:
    """Add a ``component`` column that rows share if and only if a path in ``edges`` connects their ``vertex_col``.

    ``edges`` has two vertex columns. Each component is labelled with an arbitrary one of its vertices.
    """
    scratch_dir = scratch_folder(df.sparkSession, "components")
    mappings: list[DataFrame] = []
    edges = _checkpoint_distinct_edges(edges.toDF("a", "b"), f"{scratch_dir}/0")
    while not edges.isEmpty():
        mapping_df = _find_merge_targets(edges)
        mappings.append(mapping_df)
        edges = _checkpoint_distinct_edges(
            _relabel_vertices(
                _relabel_vertices(edges, "a", mapping_df), "b", mapping_df
            ),
            f"{scratch_dir}/{len(mappings)}",
        )

    # Compose the mappings in reverse order so that the smallest tables are joined first.
    mappings.insert(0, df.selectExpr("*", f"{vertex_col} AS target"))
    result_df = mappings.pop()
    while mappings:
        result_df = _relabel_vertices(mappings.pop(), "target", result_df)
    return result_df.withColumnRenamed("target", "component")
