"""Cluster similar texts using MinHash LSH, exact Jaccard verification and connected components.

The result matches an all-pairs comparison within every bucket, without materializing the pairs. Identical texts
are deduplicated first. Each bucket's members are then compared with one hub node, which connects most
near-duplicate clusters in linear time. After that, only members outside their bucket's largest component are
compared with the others, in growing batches, until none remain. Comparisons run in bounded-size tiles, so a skewed
bucket is spread over many tasks. Before such a bucket gets expensive, texts that share too few shingles with all
other components are pruned.
"""

import math
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    ceil,
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    sha2,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from sirenway.llm.kernels.jaccard import link_tiles, shingle_rows
from sirenway.llm.kernels.signatures import band_keys
from sirenway.llm.tasks import map_column, map_rows
from sirenway.operators.components import connected_components_from_edges
from sirenway.operators.lookup import lookup_join
from sirenway.storage.scratch import Scratch, materialize

# Number of texts per tile side. A text counts as one extra for every TEXT_LOAD_BYTES of its length.
TILE_TEXTS = 256
TEXT_LOAD_BYTES = 16_384
PROBE_GROWTH = 8
SIGNATURE_BATCH_SIZE = 128


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    `miss_chance` bounds the probability that a pair exactly at `threshold` shares no band; more similar pairs are
    missed far less often. Increasing `band_rows` reduces false positives but requires more bands.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    miss_chance: float = 1e-4
    band_rows: int = 5

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold <= 1
            and 0 < self.miss_chance < 1
            and min(self.shingle_words, self.band_rows) > 0
        ):
            raise ValueError(f"Not a usable setting: {self}")

    @property
    def bands(self) -> int:
        if self.threshold == 1:
            return 1
        return math.ceil(
            math.log(self.miss_chance) / math.log1p(-(self.threshold**self.band_rows))
        )


def cluster_similar_texts(
    texts: DataFrame,
    config: SimilarityConfig,
    weighted: bool,
    tile_texts: int = TILE_TEXTS,
) -> DataFrame:
    """Assign each distinct `key` an arbitrary `group` id, shared by transitively similar texts.

    Each key must be non-null and identify one `text`. If `weighted`, shingles are weighted by frequency and
    signatures use DartMinHash; otherwise shingles form a set and signatures use standard MinHash.
    """
    shingle_options = {"shingle_words": config.shingle_words, "weighted": weighted}
    compute_band_keys = partial(
        band_keys, **shingle_options, bands=config.bands, band_rows=config.band_rows
    )
    with Scratch() as scratch:
        signatures = scratch.materialize(
            texts.select(
                "key",
                unhex(sha2("text", 256)).alias("digest"),
                (1 + octet_length("text") / TEXT_LOAD_BYTES).cast("int").alias("load"),
                map_column(
                    "text", compute_band_keys, "array<long>", SIGNATURE_BATCH_SIZE
                ).alias("buckets"),
            )
        )
        nodes = scratch.materialize(
            signatures.dropDuplicates(["digest"]).withColumn(
                "node", monotonically_increasing_id()
            )
        )
        members = scratch.materialize(_find_bucket_collisions(nodes))
        candidate_keys = nodes.join(
            members.select("node").distinct(), "node", "left_semi"
        ).select("key", "node")
        candidates = scratch.materialize(
            lookup_join(texts, candidate_keys, ["key"])
            .select("node", "text")
            .distinct()
        )
        components = _CandidateVerifier(
            candidates, shingle_options, config.threshold, tile_texts, scratch
        ).components(members)
        groups = _with_component_labels(nodes, components).select(
            "digest", col("label").alias("group")
        )
        return materialize(
            lookup_join(signatures.select("key", "digest"), groups, ["digest"])
            .select("key", "group")
            .distinct()
        )


@dataclass(frozen=True)
class _CandidateVerifier:
    """Verifies nodes that share an LSH bucket by the exact Jaccard similarity of their `text`."""

    texts: DataFrame
    shingling: dict
    threshold: float
    tile_texts: int
    scratch: Scratch

    def components(self, members: DataFrame) -> DataFrame:
        is_hub = col("node") == col("hub")
        # Different bands usually pick the same hub, so merge buckets that share one.
        hub_buckets = members.select(
            col("hub").alias("bucket"),
            "node",
            "load",
            col("node").alias("label"),
            is_hub.alias("probe"),
        )
        edges = self._links(hub_buckets.distinct())
        pending = members.filter(~is_hub)
        num_probes = self.tile_texts
        while True:
            components = self.scratch.materialize(
                connected_components_from_edges(edges)
            )
            if pending.isEmpty():
                return components
            labelled = self.scratch.materialize(
                _with_component_labels(
                    pending.select("bucket", "node", "load"), components
                )
            )
            if num_probes > self.tile_texts:
                labelled = self.scratch.materialize(self._hopeful(labelled))
            unresolved = self.scratch.materialize(_choose_probes(labelled, num_probes))
            if unresolved.isEmpty():
                return components
            edges = edges.unionByName(self._links(unresolved))
            pending = unresolved.filter(~col("probe") & ~col("last_turn"))
            num_probes = num_probes * PROBE_GROWTH

    def _links(self, members: DataFrame) -> DataFrame:
        """Compare each `probe` with all members of its bucket and return the edges between labels."""
        tiles = lookup_join(_in_tiles(members, self.tile_texts), self.texts, ["node"])
        sorted_tiles = tiles.repartition("tile").sortWithinPartitions("tile")
        find_edges = partial(link_tiles, **self.shingling, threshold=self.threshold)
        return self.scratch.materialize(
            sorted_tiles.mapInArrow(find_edges, "hub long, node long")
        )

    def _hopeful(self, members: DataFrame) -> DataFrame:
        """Keep members that share enough shingles with all other labels combined to reach the threshold.

        This prunes, in linear time, large buckets of texts that share a template but differ in content.
        """
        texts = self.texts.join(members.select("node", "label").distinct(), "node")
        explode_shingles = partial(shingle_rows, **self.shingling)
        shingles = map_rows(
            texts, explode_shingles, "node long, label long, size long, shingle long"
        )
        shared_shingles = (
            shingles.groupBy("shingle")
            .agg((F.min("label") < F.max("label")).alias("shared"))
            .filter("shared")
        )
        overlap_counts = (
            lookup_join(shingles, shared_shingles, ["shingle"])
            .groupBy("node", "size")
            .count()
        )
        return lookup_join(
            members,
            overlap_counts.filter(col("count") / col("size") >= self.threshold),
            ["node"],
            "left_semi",
        )


def _find_bucket_collisions(nodes: DataFrame) -> DataFrame:
    """Return the members of buckets with more than one node, each with its bucket's `hub`."""
    members = nodes.select("node", "load", explode("buckets").alias("bucket"))
    hubs = members.groupBy("bucket").agg(
        F.min("node").alias("hub"), count("*").alias("size")
    )
    return lookup_join(members, hubs.filter(col("size") > 1).drop("size"), ["bucket"])


def _with_component_labels(nodes: DataFrame, components: DataFrame) -> DataFrame:
    labelled = lookup_join(nodes, components, ["node"], "left")
    return labelled.withColumn("label", coalesce("component", "node")).drop("component")


def _choose_probes(members: DataFrame, num_probes: int) -> DataFrame:
    """Return the members of buckets with multiple labels, flagging about `num_probes` per bucket as `probe`.

    Probes are sampled from members outside the most common label. `last_turn` is true if all of those are sampled.
    """
    bucket_stats = (
        members.groupBy("bucket", "label")
        .count()
        .groupBy("bucket")
        .agg(
            F.max(struct("count", "label"))["label"].alias("commonest"),
            (F.sum("count") - F.max("count")).alias("outsiders"),
        )
        .filter(col("outsiders") > 0)
    )
    is_sampled = (
        pmod(xxhash64("bucket", "node", lit(num_probes)), col("outsiders")) < num_probes
    )
    return lookup_join(members, bucket_stats, ["bucket"]).select(
        *members.columns,
        ((col("label") != col("commonest")) & is_sampled).alias("probe"),
        (col("outsiders") <= num_probes).alias("last_turn"),
    )


def _in_tiles(members: DataFrame, tile_texts: int) -> DataFrame:
    """Split each bucket into a tile grid, replicating each probe across one row and each member down one column."""

    def count_splits(load: Column) -> Column:
        return least(ceil(F.sum(load) / tile_texts), count(load))

    def make_tile(row: Column, column: Column) -> Column:
        return struct(row.alias("row"), column.alias("column"))

    grids = members.groupBy("bucket").agg(
        count_splits(when(col("probe"), col("load"))).alias("rows"),
        count_splits(col("load")).alias("columns"),
    )
    node_row, node_column = (
        pmod(xxhash64("node"), col(dimension)) for dimension in ("rows", "columns")
    )
    column_tiles = transform(
        sequence(lit(0), col("rows") - 1), lambda row: make_tile(row, node_column)
    )
    row_tiles = transform(
        sequence(lit(0), col("columns") - 1), lambda column: make_tile(node_row, column)
    )
    return (
        lookup_join(members, grids.filter(col("rows") > 0), ["bucket"])
        .withColumn(
            "place",
            explode(
                when(col("probe"), array_union(column_tiles, row_tiles)).otherwise(
                    column_tiles
                )
            ),
        )
        .select(
            xxhash64("bucket", "place").alias("tile"),
            "node",
            "label",
            (col("probe") & (col("place.row") == node_row)).alias("probe"),
            (col("place.column") == node_column).alias("target"),
        )
    )
