"""Find near-duplicate embeddings by exact cosine similarity, compared in tiles along their principal axes.

Identical vectors are deduplicated first, then ordered along the first principal axis and split into blocks. A
vector is compared only with blocks within its search radius on that axis, and inside a tile a comparison exits
early once the leading dimensions rule out the threshold. There are no false negatives. For isotropic data, few
tiles can be pruned and the cost is quadratic in the number of vectors.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    exists,
    explode,
    floor,
    forall,
    greatest,
    isnotnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    xxhash64,
)

from sirenway.llm.kernels.cosine import find_tile_links, second_moments, unit_vectors
from sirenway.llm.tasks import map_column
from sirenway.operators.components import connected_components_from_edges
from sirenway.operators.lookup import lookup_join
from sirenway.storage.scratch import Scratch, materialize

THRESHOLD = 0.9
BLOCK_BYTES = 8 << 20

# Principal axes are computed from at most this many dimensions, which caps their matrix at 8 MB. Any remaining
# dimensions contribute to the pruning bounds through their norm, and to the exact cosine in full.
MAX_AXES = 1024

# Number of histogram slices along the first axis, from -1 to 1, used to find block boundaries.
NUM_SLICES = 1024


def find_embedding_duplicates(
    embeddings: DataFrame, threshold: float = THRESHOLD, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return each row's `vec_id`, degree (`n_links`), smallest connected id (`component_id`) and `kept` flag.

    Rows are linked if the double-precision cosine similarity of their `embedding` is at least `threshold`. Vectors
    of different dimensions are never linked. A row has no links and is kept if its id is null, or if its vector is
    null, empty, zero or has a null or non-finite element. Duplicate rows count as separate vectors and get
    identical results.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("threshold must be a cosine, from -1 to 1")
    vectors = embeddings.select(
        "vec_id", col("embedding").cast("array<double>").alias("vector")
    )
    is_valid = isnotnull("vec_id") & _is_finite_nonzero(col("vector"))
    invalid_results = vectors.filter(~is_valid).select(
        "vec_id", lit(0).alias("n_links"), col("vec_id").alias("component_id")
    )

    distinct_vectors = (
        vectors.filter(is_valid)
        .groupBy("vector")
        .agg(F.min("vec_id").alias("first"), count("*").alias("copies"))
    )
    nodes = materialize(
        distinct_vectors.withColumn("node", monotonically_increasing_id())
    )
    link_summary = nodes.select("node", "vector").join(
        _summarise_links(nodes, _links(nodes, threshold, block_bytes)), "node"
    )
    valid_results = lookup_join(
        vectors.filter(is_valid), link_summary, ["vector"]
    ).select(*invalid_results.columns)
    return valid_results.unionByName(invalid_results).withColumn(
        "kept", col("vec_id").eqNullSafe(col("component_id"))
    )


def _is_finite_nonzero(vector: Column) -> Column:
    is_finite = forall(vector, lambda value: F.abs(value) < math.inf)
    return (is_finite & exists(vector, lambda value: value != 0)).eqNullSafe(True)


def _links(nodes: DataFrame, threshold: float, block_bytes: int) -> DataFrame:
    """Return one row per tile and linked `node`, with its `links` count in that tile and a connected `hub`."""
    sc = nodes.sparkSession.sparkContext
    num_nodes, mean_width = nodes.select(count("*"), avg(size("vector"))).first()
    width = math.ceil(mean_width or 1)
    axes = sc.broadcast(_compute_principal_axes(nodes, min(width, MAX_AXES)))
    # Larger blocks reduce vector replication, but there should be enough tiles to keep every core busy.
    max_rows_for_parallelism = num_nodes / math.sqrt(4 * sc.defaultParallelism)
    block_rows = math.ceil(
        max(min(block_bytes / (8 * width), max_rows_for_parallelism), 1)
    )

    def find_links(tile: pa.Table) -> pa.Table:
        return find_tile_links(tile, axes.value, threshold)

    with Scratch() as scratch:
        sliced_nodes = scratch.materialize(
            nodes.select("node", "copies", "vector", _slice_index(axes).alias("slice"))
        )
        tiles = _in_tiles(sliced_nodes, threshold, block_rows).groupBy(
            "low", "high", size("vector")
        )
        return materialize(
            tiles.applyInArrow(find_links, "node long, hub long, links long")
        )


def _compute_principal_axes(nodes: DataFrame, width: int) -> np.ndarray:
    """Return the unit vectors' principal axes as orthonormal columns, ordered by decreasing eigenvalue.

    The vectors are not mean-centred, so cosine similarities are preserved.
    """
    partial_moments = nodes.select("vector").mapInArrow(
        partial(second_moments, width=width), "cell long, value double"
    )
    cells = partial_moments.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    moments = np.bincount(
        cells["cell"].to_numpy(), cells["value"].to_numpy(), width * width
    )
    return np.linalg.eigh(moments.reshape(width, width)).eigenvectors[:, ::-1].copy()


def _slice_index(axes: Broadcast) -> Column:
    def assign_slices(vectors: pa.ListArray) -> pa.Array:
        projections = unit_vectors(vectors, len(axes.value)) @ axes.value[:, 0]
        return pa.array(
            ((projections + 1) / 2 * NUM_SLICES)
            .clip(0, NUM_SLICES - 1)
            .astype(np.int32)
        )

    return map_column("vector", assign_slices, "int")


def _in_tiles(sliced_nodes: DataFrame, threshold: float, block_rows: int) -> DataFrame:
    """Assign each vector a `block` and replicate it to every tile (`low`, `high`) that may contain a match.

    Rows within a slice are ordered by hash, so a dense cluster of near-duplicates is still spread across blocks.
    """
    slice_counts = dict(sliced_nodes.groupBy("slice").count().collect())
    slice_offsets = lit(
        np.cumsum([0, *(slice_counts.get(index, 0) for index in range(NUM_SLICES))])
    )
    # Upper bound, in slices, on the distance between linked unit vectors along any axis.
    radius = math.ceil(math.sqrt(2 - 2 * threshold) / 2 * NUM_SLICES) + 1

    def get_slice_offset(shift: int) -> Column:
        return slice_offsets[
            least(greatest(col("slice") + shift, lit(0)), lit(NUM_SLICES))
        ]

    def get_block(position: Column) -> Column:
        return floor(position / block_rows)

    node_block = get_block(
        get_slice_offset(0)
        + pmod(xxhash64("node"), get_slice_offset(1) - get_slice_offset(0))
    )
    candidate_blocks = sequence(
        get_block(get_slice_offset(-radius)),
        get_block(get_slice_offset(radius + 1) - 1),
    )
    replicated = sliced_nodes.select(
        "node",
        "copies",
        "vector",
        node_block.alias("block"),
        explode(candidate_blocks).alias("other"),
    )
    return replicated.withColumns(
        {"low": least("block", "other"), "high": greatest("block", "other")}
    ).drop("other")


def _summarise_links(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Compute `n_links` and `component_id` for the rows that each `node` represents."""
    members = materialize(
        nodes.join(
            links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
        )
        .join(connected_components_from_edges(links), "node", "left")
        .select(
            "node",
            "first",
            coalesce("component", "node").alias("component"),
            (coalesce("links", lit(0)) + col("copies") - 1).alias("n_links"),
        )
    )
    component_ids = members.groupBy("component").agg(
        F.min("first").alias("component_id")
    )
    return lookup_join(members, component_ids, ["component"]).select(
        "node", "n_links", "component_id"
    )
