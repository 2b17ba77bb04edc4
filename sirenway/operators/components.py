"""Connected components by iterative graph contraction."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from sirenway.kernels.graphs import collapse_chunks
from sirenway.operators.lookup import lookup_join
from sirenway.storage.scratch import materialize

CHUNK_EDGES = 1_000_000


def connected_components(
    members: DataFrame,
    keys: Sequence[str],
    area: str | None = None,
    chunk_edges: int = CHUNK_EDGES,
) -> DataFrame:
    """Return one row per `node` (a long) with its `component`, identified by one of the component's node ids.

    Nodes are connected if any of their rows in `members` match on `keys`, using null-safe equality. Each node is
    linked to its group's hub, so a group of n nodes produces n edges. Passing an `area` column that most
    connected nodes share improves locality, so the first iteration does nearly all the work.
    """
    return _contract_iteratively(
        _partition_edges(_with_hubs(members, keys), area or "hub"), chunk_edges
    )


def connected_components_from_edges(
    edges: DataFrame, chunk_edges: int = CHUNK_EDGES
) -> DataFrame:
    """Return the `component` of every `node` at either end of the `(hub, node)` edges. Scans `edges` twice.

    If the edges fit in one chunk, each node gets a single root and no shuffle is needed.
    """
    if edges.count() <= chunk_edges:
        roots = _find_chunk_roots(
            edges.select("hub", "node").coalesce(1), chunk_edges, salt=0
        )
        return roots.withColumnRenamed("root", "component")
    return _contract_iteratively(_partition_edges(edges, "hub"), chunk_edges)


def _partition_edges(edges: DataFrame, partition_key: str) -> DataFrame:
    return (
        edges.hint("rebalance", partition_key)
        .sortWithinPartitions(partition_key)
        .select("hub", "node")
    )


def _find_chunk_roots(chunks: DataFrame, chunk_edges: int, salt: int) -> DataFrame:
    collapse = partial(collapse_chunks, chunk_edges=chunk_edges, salt=salt)
    return materialize(chunks.mapInPandas(collapse, "node long, root long"))


def _contract_iteratively(chunks: DataFrame, chunk_edges: int) -> DataFrame:
    """Contract the components within each chunk of edges, repeating until every node has a single root.

    Nodes that appear in several chunks link their roots into a smaller graph for the next iteration. The number
    of iterations is logarithmic in the graph's size, regardless of its diameter.
    """
    mappings = []
    while True:
        roots = _find_chunk_roots(chunks, chunk_edges, salt=len(mappings))
        node_roots = roots.groupBy("node").agg(
            F.min("root").alias("component"), F.max("root").alias("last_root")
        )
        mappings.append(node_roots.drop("last_root"))
        if node_roots.where(col("component") != col("last_root")).isEmpty():
            break
        root_members = roots.select(
            col("node").alias("shared"), col("root").alias("node")
        )
        chunks = _partition_edges(
            _with_hubs(root_members, ["shared"]).where(col("hub") != col("node")), "hub"
        )

    components = mappings.pop()
    for mapping in reversed(mappings):
        merged = components.select(
            col("node").alias("component"), col("component").alias("merged")
        )
        components = lookup_join(mapping, merged, ["component"], "left").select(
            "node", coalesce("merged", "component").alias("component")
        )
    return components


def _with_hubs(members: DataFrame, keys: Sequence[str]) -> DataFrame:
    return lookup_join(
        members,
        members.groupBy(*keys).agg(F.min("node").alias("hub")),
        keys,
        match_nulls=True,
    )
