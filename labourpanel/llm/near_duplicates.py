"""Exact and near-duplicate detection using DartMinHash LSH with exact verification.

Each text is represented as a set of word shingles weighted by frequency. Two texts share an edge if their weighted
Jaccard similarity meets the threshold, and a duplicate class is a connected component of the resulting graph.

1. Identical texts are deduplicated into one node, so exact duplicates add no comparison cost.
2. Nodes that share an LSH band key form a bucket. Buckets are grouped by their most central node, the *hub*.
3. Each hub group is split into blocks of bounded size. A block and its hub form a *tile*, which one task compares
   exactly, emitting at most one spanning edge per text instead of all pairs. This resolves small groups, and handles
   a large group of near duplicates in linear time.
4. Large groups that still contain several classes are not truncated. Texts that share too few shingles with other
   classes provably have no further edges, which prunes those that only share a passage. The remaining texts are
   compared in tiles made of block pairs.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from labourpanel.llm import darts
from labourpanel.llm.components import (
    compose_labels,
    connected_components,
    relabel_nodes,
)
from labourpanel.llm.frames import (
    MaterialisedTable,
    pack_columns,
    prefilter_by_bitmap,
    materialise_with_stats,
    unpack_columns,
)
from labourpanel.llm.text import (
    chunk_batches,
    tokenise_words,
    hash_shingles,
    slice_texts,
)
from labourpanel.session import materialise

# Target average number of shingles per block. Small blocks are cheaper to compare with their hub, while large blocks
# are replicated less often in pairwise block comparisons.
HUB_BLOCK_SHINGLES = 1 << 15
BLOCK_SHINGLES = 1 << 18

# Minimum shingle count assumed per text when sizing blocks, which bounds the number of texts per block.
LEAST_SHINGLES = 1 << 8

# Maximum number of shingles compared in one matrix multiplication.
PRODUCT_COLUMNS = 2048


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate matching settings. The default bands miss 1 in 190,000 pairs at a similarity of exactly 0.8."""

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 40
    band_size: int = 6

    def weighted_sets(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for text_slice in slice_texts(texts):
            for hashes in hash_shingles(
                tokenise_words(texts[text_slice]), self.shingle_words
            ):
                yield np.unique(hashes, return_counts=True)

    def occurrences(self, texts: pa.Array) -> list[np.ndarray]:
        """Return one hash per shingle occurrence in each text, so set intersection gives the weighted overlap."""
        return [
            darts.split_into_unit_strips(*weighted_set)[0]
            for weighted_set in self.weighted_sets(texts)
        ]

    def sketch(self, texts: pa.Array) -> pa.Array:
        """Return each text's total ``weight`` and LSH band keys. Texts without words have no band keys."""
        num_hashes = self.bands * self.band_size
        signatures = np.zeros((len(texts), num_hashes), np.int64)
        weights = np.zeros(len(texts), np.int64)
        for row, (shingles, counts) in enumerate(self.weighted_sets(texts)):
            if len(shingles):
                signatures[row], weights[row] = (
                    darts.compute_minhash_signature(shingles, counts, num_hashes),
                    counts.sum(),
                )
        offsets = np.append(0, np.cumsum(weights > 0) * self.bands).astype(np.int32)
        band_keys = pa.ListArray.from_arrays(
            offsets,
            darts.compute_lsh_band_keys(signatures[weights > 0], self.bands).ravel(),
        )
        return pa.StructArray.from_arrays([weights, band_keys], ["weight", "buckets"])


def _compute_intersection_sizes(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Compute intersection sizes for each pair of different sets by matrix multiplication over shared elements."""
    elements = np.concatenate(sets)
    set_indices = np.repeat(np.arange(len(sets)), [len(members) for members in sets])
    _, first_indices, inverse, counts = np.unique(
        elements, return_index=True, return_inverse=True, return_counts=True
    )
    is_shared = counts[inverse] > 1
    # Order columns by the first set containing them, so each column chunk touches few sets when sets are unrelated.
    columns = np.unique(first_indices[inverse[is_shared]], return_inverse=True)[1]
    set_indices = set_indices[is_shared]
    intersections = np.zeros((len(sets), len(sets)), np.int32)
    num_columns = columns.max(initial=-1) + 1
    for start in range(0, num_columns, PRODUCT_COLUMNS):
        in_chunk = (columns >= start) & (columns < start + PRODUCT_COLUMNS)
        chunk_sets, rows = np.unique(set_indices[in_chunk], return_inverse=True)
        incidence = np.zeros(
            (len(chunk_sets), min(PRODUCT_COLUMNS, num_columns - start)), np.float32
        )
        incidence[rows, columns[in_chunk] - start] = 1
        intersections[np.ix_(chunk_sets, chunk_sets)] += (
            incidence @ incidence.T
        ).astype(np.int32)
    return intersections


def _find_spanning_edges(
    labels: np.ndarray, shingle_sets: Sequence[np.ndarray], threshold: float
) -> pa.RecordBatch:
    """Return edges spanning the tile's connected components: at most one per text, from its ``label`` to a smaller one.

    Texts may share a label without being similar in this tile. Each text is visited only once, so its edge is never
    overwritten.
    """
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    intersections = _compute_intersection_sizes(shingle_sets)
    adjacency = intersections / (sizes[:, None] + sizes - intersections) >= threshold
    min_labels = labels.copy()
    unvisited = np.ones(len(labels), bool)
    for root in np.argsort(labels):
        frontier = np.flatnonzero(
            unvisited[root] & unvisited & (labels == labels[root])
        )
        while len(frontier):
            min_labels[frontier], unvisited[frontier] = labels[root], False
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
    return pa.record_batch(
        {
            "label": labels[labels != min_labels],
            "smallest": min_labels[labels != min_labels],
        }
    )


def _find_tile_edges(
    batches: Iterator[pa.RecordBatch], config: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    """Yield spanning edges from rows sorted by tile. Most tiles hold two texts, so shingling is batched across tiles."""
    rows = (
        row
        for batch in chunk_batches(batches)
        for row in zip(
            *batch.drop_columns("text").to_pydict().values(),
            config.occurrences(batch["text"])
        )
    )
    for _, tile_rows in groupby(rows, key=lambda row: row[:2]):
        _, _, labels, shingle_sets = zip(*tile_rows)
        yield _find_spanning_edges(np.array(labels), shingle_sets, config.threshold)


def _cluster_within_tiles(
    members: DataFrame, node_texts: DataFrame, config: SimilarityConfig
) -> MaterialisedTable:
    """Compare texts within each ``hub`` and ``tile``, and return the connected component labels."""
    tiles = members.join(node_texts, "node").select("hub", "tile", "label", "text")
    sorted_tiles = tiles.repartition("hub", "tile").sortWithinPartitions("hub", "tile")
    edges = sorted_tiles.mapInArrow(
        lambda batches: _find_tile_edges(batches, config), "label long, smallest long"
    )
    return connected_components(edges)


def _group_nodes_by_hub(nodes: DataFrame) -> DataFrame:
    """Return ``hub``, ``node`` and ``weight`` rows such that any two nodes sharing a bucket also share a hub."""
    postings = nodes.select("node", "weight", F.explode("buckets").alias("bucket"))
    shared_buckets = materialise_with_stats(
        postings.groupBy("bucket").count().filter(F.col("count") > 1)
    )
    shared_postings = prefilter_by_bitmap(postings, shared_buckets.rows, "bucket").join(
        shared_buckets.side, "bucket"
    )
    members = materialise(
        shared_postings.withColumn(
            "centrality", F.sum("count").over(Window.partitionBy("node"))
        )
    )
    hubs = materialise_with_stats(
        members.groupBy("bucket").agg(
            F.max(F.struct("centrality", "node"))["node"].alias("hub")
        )
    )
    return materialise(
        members.join(hubs.side, "bucket").select("hub", "node", "weight").distinct()
    )


def _load(condition: Column) -> Column:
    return F.sum(
        F.when(condition, F.greatest("weight", F.lit(LEAST_SHINGLES))).otherwise(0)
    )


def _required_block_count(
    condition: Column, shingles_per_block: Column | int
) -> Column:
    return F.least(F.ceil(_load(condition) / shingles_per_block), F.count_if(condition))


def _assign_block(block_count_col: str) -> Column:
    return F.pmod(F.xxhash64("node"), F.col(block_count_col))


def _build_posting_lists(
    batches: Iterator[pa.RecordBatch], config: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    """Yield one row per ``shingle`` in each chunk, with its ``nodes`` and their ``lowest`` and ``highest`` label."""
    for batch in chunk_batches(batches):
        shingle_sets = config.occurrences(batch["text"])
        row_indices = np.repeat(
            np.arange(len(shingle_sets)), [len(shingles) for shingles in shingle_sets]
        )
        node_columns = {
            name: batch[name].take(row_indices) for name in ("node", "label")
        }
        postings = pa.table(
            {"shingle": np.concatenate(shingle_sets).view(np.int64), **node_columns}
        )
        by_shingle = postings.group_by("shingle", use_threads=False)
        posting_lists = by_shingle.aggregate(
            [("node", "list"), ("label", "min"), ("label", "max")]
        )
        renames = {
            "shingle": "shingle",
            "node_list": "nodes",
            "label_min": "lowest",
            "label_max": "highest",
        }
        yield from posting_lists.select(list(renames)).rename_columns(
            list(renames.values())
        ).to_batches()


def _count_node_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield one row per ``node`` in each batch, with the number of posting lists containing it as ``foreign``."""
    for batch in batches:
        yield pa.record_batch(
            batch["nodes"].flatten().value_counts().flatten(), names=["node", "foreign"]
        )


def _count_cross_class_shingles(
    members: DataFrame, node_texts: DataFrame, config: SimilarityConfig
) -> MaterialisedTable:
    """Count each node's shingle occurrences that also appear in a text from another class.

    Each shingle is looked up once per chunk, regardless of how many texts contain it. Nodes are counted directly from
    the posting lists, so a common passage is never exploded into one row per shingle per text.
    """
    texts = node_texts.join(
        materialise_with_stats(members.select("node", "label").distinct()).side, "node"
    ).select("node", "label", "text")
    schema = "shingle long, nodes array<long>, lowest long, highest long"
    posting_lists = materialise(
        texts.mapInArrow(lambda batches: _build_posting_lists(batches, config), schema)
    )
    shingle_flags = posting_lists.groupBy("shingle").agg(
        (F.min("lowest") < F.max("highest")).alias("crosses")
    )
    cross_class_shingles = materialise_with_stats(
        shingle_flags.filter("crosses").select("shingle")
    )
    cross_class_postings = posting_lists.join(
        cross_class_shingles.side, "shingle", "left_semi"
    ).select("nodes")
    partial_counts = cross_class_postings.mapInArrow(
        _count_node_postings, "node long, foreign long"
    )
    return materialise_with_stats(
        partial_counts.groupBy("node").agg(F.sum("foreign").alias("foreign"))
    )


def _build_remaining_tiles(
    members: DataFrame, node_texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Build tiles covering all node pairs in a hub group that are in different classes and may still be similar."""
    hub_stats = members.groupBy("hub").agg(
        F.min("weight").alias("lightest"), F.min("label"), F.max("label")
    )
    multi_class_hubs = materialise_with_stats(
        hub_stats.filter(F.col("min(label)") < F.col("max(label)")).select(
            "hub", "lightest"
        )
    )
    members = members.join(multi_class_hubs.side, "hub")
    # Similar texts overlap by at least threshold / (1 + threshold) of their combined weight.
    threshold = config.threshold
    min_overlap = (
        threshold
        / (1 + threshold)
        * (F.col("weight") + F.greatest("lightest", threshold * F.col("weight")))
    )
    with_overlap = members.join(
        _count_cross_class_shingles(members, node_texts, config).side, "node"
    )
    candidates = materialise(
        with_overlap.filter(F.col("foreign") >= F.floor(min_overlap))
    )

    # The largest class in a hub group is its core, whose blocks need not be compared with each other. Core blocks are
    # sized no larger than the blocks they are paired with, since core-to-core comparisons in a tile are wasted work.
    class_sizes = candidates.groupBy("hub", "label").count()
    cores = materialise_with_stats(
        class_sizes.groupBy("hub").agg(
            F.max(F.struct("count", "label"))["label"].alias("core")
        )
    )
    with_core = candidates.join(cores.side, "hub")
    in_core = F.col("label") == F.col("core")
    core_block_size = F.least(
        F.greatest(_load(~in_core), F.lit(HUB_BLOCK_SHINGLES)), F.lit(BLOCK_SHINGLES)
    )
    num_outer_blocks = _required_block_count(~in_core, BLOCK_SHINGLES)
    num_core_blocks = _required_block_count(in_core, core_block_size)
    block_counts = with_core.groupBy("hub").agg(
        num_outer_blocks.alias("outer"), num_core_blocks.alias("inner")
    )
    block = F.when(in_core, F.col("outer") + _assign_block("inner")).otherwise(
        _assign_block("outer")
    )
    num_paired_blocks = F.when(in_core, F.col("outer")).otherwise(
        F.col("outer") + F.col("inner")
    )
    return (
        with_core.join(
            materialise_with_stats(block_counts.filter(F.col("outer") > 0)).side, "hub"
        )
        .withColumn("partner", F.explode(F.sequence(F.lit(0), num_paired_blocks - 1)))
        .withColumn(
            "tile",
            F.shiftleft(F.least(block, F.col("partner")), 32)
            + F.greatest(block, F.col("partner")),
        )
    )


def _text_digest() -> Column:
    return F.unhex(F.left(F.sha2(F.coalesce("text", F.lit("")), 256), F.lit(32)))


def _compute_node_labels(
    documents: DataFrame, nodes: DataFrame, config: SimilarityConfig
) -> MaterialisedTable:
    hub_groups = _group_nodes_by_hub(nodes)
    candidates = materialise_with_stats(
        nodes.select("digest", "node").join(hub_groups, "node", "left_semi")
    )
    texts = prefilter_by_bitmap(
        documents.select(_text_digest().alias("digest"), "text"),
        candidates.rows,
        "digest",
    )
    unique_texts = texts.dropDuplicates(["digest"]).join(candidates.side, "digest")
    node_texts = materialise(
        unique_texts.select("node", F.make_valid_utf8("text").alias("text"))
    )

    num_blocks = _required_block_count(F.lit(True), HUB_BLOCK_SHINGLES).alias("blocks")
    large_groups = materialise_with_stats(
        hub_groups.groupBy("hub").agg(num_blocks).filter(F.col("blocks") > 1)
    )
    is_hub = F.col("node") == F.col("hub")
    tile_ids = F.when(is_hub, F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(
        F.array(_assign_block("blocks"))
    )
    tile_members = (
        hub_groups.join(large_groups.side, "hub", "left")
        .fillna(1, ["blocks"])
        .withColumn("tile", F.explode(tile_ids))
    )
    labels = _cluster_within_tiles(
        tile_members.withColumn("label", F.col("node")), node_texts, config
    )
    if not large_groups.count:
        return labels
    members = relabel_nodes(
        hub_groups.join(large_groups.side, "hub", "left_semi").withColumn(
            "label", F.col("node")
        ),
        "label",
        labels,
    )
    return compose_labels(
        labels,
        _cluster_within_tiles(
            _build_remaining_tiles(materialise(members), node_texts, config),
            node_texts,
            config,
        ),
    )


def _assign_duplicate_classes(
    documents: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return each row's ``key``, with the ``class_size`` and ``first`` key of its duplicate class."""

    def sketch(texts: pa.Array) -> pa.Array:
        return config.sketch(texts)

    sketch_col = F.arrow_udf(sketch, "weight long, buckets array<long>")(
        F.make_valid_utf8("text")
    )
    sketches = materialise(
        documents.select(_document_sort_key().alias("key"), sketch_col.alias("sketch"))
    )
    unique_sketches = sketches.select("key.digest", "sketch.*").dropDuplicates(
        ["digest"]
    )
    nodes = materialise(
        unique_sketches.withColumn("node", F.monotonically_increasing_id())
    )
    labels = relabel_nodes(
        nodes.select("digest", "node"),
        "node",
        _compute_node_labels(documents, nodes, config),
    )
    labelled_keys = materialise(
        sketches.select("key", "key.digest")
        .join(labels, "digest")
        .select("key", "node")
    )
    classes = labelled_keys.groupBy("node").agg(
        F.min("key").alias("first"), F.count("*").alias("class_size")
    )
    joined = labelled_keys.join(
        materialise_with_stats(classes.filter(F.col("class_size") > 1)).side,
        "node",
        "left",
    )
    return joined.select(
        "key", F.coalesce("first", "key").alias("first"), "class_size"
    ).fillna(1, ["class_size"])


def _document_sort_key() -> Column:
    """Return a key that identifies a document and sorts by id, nulls last."""
    return F.struct(
        F.isnull("doc_id").alias("lacks_id"),
        F.col("doc_id").alias("doc_id"),
        _text_digest().alias("digest"),
    )


def find_near_duplicate_classes(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Assign each document to a near-duplicate class.

    Returns ``doc_id``, ``class_id`` (the smallest id in the class), ``class_size`` and ``is_representative``.

    Words are lowercased runs of letters and digits, and texts are never truncated. A text shorter than the shingle
    size forms a single shingle. A text without words is grouped only with its exact duplicates, and null text is
    treated as empty. The output has one row per input row, including duplicate rows and rows with null or duplicate
    ids; null ids sort last within a class. Empty input produces no rows. Other columns are ignored.
    """
    return _assign_duplicate_classes(documents, config).select(
        "key.doc_id",
        F.col("first.doc_id").alias("class_id"),
        "class_size",
        (F.col("key") == F.col("first")).alias("is_representative"),
    )


def drop_near_duplicates(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one representative row per class, even if that row is duplicated. All columns are preserved."""
    duplicates = (
        _assign_duplicate_classes(documents, config)
        .filter(F.col("class_size") > 1)
        .groupBy("key", "first")
        .count()
    )
    is_first = F.col("key") == F.col("first")
    duplicate_keys = materialise_with_stats(
        duplicates.filter(~is_first | (F.col("count") > 1)).select(
            "key", is_first.alias("is_first")
        )
    )
    keyed_docs = pack_columns(documents, key=_document_sort_key())
    deduplicated = keyed_docs.join(duplicate_keys.side, "key", "left_anti")
    repeated_representatives = duplicate_keys.rows.filter("is_first")
    if not repeated_representatives.isEmpty():
        repeated_rows = prefilter_by_bitmap(
            keyed_docs, repeated_representatives, "key"
        ).join(repeated_representatives, "key", "left_semi")
        deduplicated = deduplicated.unionByName(
            repeated_rows.groupBy("key").agg(
                F.min_by("row", F.to_json("row")).alias("row")
            )
        )
    return unpack_columns(deduplicated)
