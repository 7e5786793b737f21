"""Near-duplicate detection with weighted MinHash, using improved consistent weighted sampling (Ioffe, 2010).

Documents whose TF-IDF shingle vectors match on an LSH band are candidate pairs. A pair is linked
if its weighted Jaccard similarity (the sum of element-wise minima over the sum of element-wise
maxima) reaches the threshold. A duplicate class is a connected component of linked documents.

Four exact optimizations keep the cost proportional to the corpus size:

- Shingles unique to one document can never match. They are merged into a single private weight,
  which preserves all similarities, and documents whose private fraction is too high need no signature.
- Documents with identical vectors are deduplicated to one representative.
- A document is pruned from a bucket if its private weight, combined with the bucket's smallest, puts
  the threshold out of reach. Pages that share a template but differ too much are thus never compared.
- Pairs within a bucket are never enumerated. Each document is first compared with one leader, which
  resolves entire clusters. Only if a bucket still contains multiple classes are the members outside
  the leader's class compared with all other members, in tiles of bounded size.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm import arrays, shingles
from tickloom.operators import skew
from tickloom.operators.components import connected_components
from tickloom.sources.files import save
from tickloom.sources.scratch import materialize, create_scratch_folder, scratch_scope

TILE_SHINGLES = 100_000
SAMPLED_AT_ONCE = 512
# Weights are stored as float32, so a similarity within this tolerance of the threshold counts as a match.
ROUNDING = 1e-6
VECTORS = "doc_id bigint, shared double, private double, features binary, weights binary, bands array<bigint>"


def near_duplicate_classes(
    documents: DataFrame,
    *,
    threshold: float = 0.8,
    words: int = 5,
    bands: int = 20,
    band_rows: int = 5,
    seed: int = 0,
    block_bytes: int = shingles.BLOCK_BYTES,
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Return ``doc_id`` and ``class_id`` (the smallest id in its class) for each row of ``doc_id`` and ``text``.

    A pair with similarity s becomes a candidate with probability 1 - (1 - s ** band_rows) ** bands,
    which is 0.9996 at the threshold by default. Null texts and texts without words are all duplicates
    of each other. Rows with the same id get the same class, and a null id gets a null class.
    ``block_bytes`` and ``tile_shingles`` limit per-task memory and do not affect the result. Only a
    single long text can exceed these limits, using tens of times its size in memory. Other columns
    are ignored, regardless of their names.
    """
    build_vectors = partial(
        _build_vectors,
        threshold=threshold,
        sampler=MinHashSampler(bands * band_rows, seed),
        band_rows=band_rows,
    )
    verify_links = partial(
        _verified_links, threshold=threshold, tile_shingles=tile_shingles
    )
    input_docs = documents.select(F.col("doc_id").cast("bigint"), "text")
    output_path = create_scratch_folder(documents.sparkSession, "classes")
    with scratch_scope():
        docs_with_id = input_docs.where(F.col("doc_id").isNotNull())
        vectors = materialize(
            shingles.map_weighted_shingles(
                docs_with_id, build_vectors, VECTORS, words, block_bytes
            )
        )
        classes = _find_duplicate_classes(vectors, verify_links, threshold).toDF(
            "doc_id", "class_id"
        )
        save(classes, output_path, mode="append")
    classes = documents.sparkSession.read.schema(classes.schema).parquet(output_path)
    return input_docs.join(classes, "doc_id", "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id")
    )


def drop_near_duplicates(documents: DataFrame, **options: float) -> DataFrame:
    """Keep the rows whose id is null or the smallest in its duplicate class, preserving all columns."""
    duplicates = near_duplicate_classes(documents, **options).where(
        F.col("doc_id") != F.col("class_id")
    )
    return skew.attach(
        documents, duplicates.select("doc_id").distinct(), ["doc_id"], "anti"
    )


class MinHashSampler:
    """Draws ``count`` consistent weighted samples from a vector.

    The probability that two vectors match on a sample equals their weighted Jaccard similarity.
    """

    def __init__(self, count: int, seed: int):
        rng = np.random.default_rng(seed)
        self._salts = rng.integers(2**64, size=(5, 1), dtype=np.uint64)
        self._multipliers = rng.integers(2**32, size=(5, count, 1), dtype=np.uint32) | 1

    def sample(self, hashes: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return the signature: for each sample, a hash of the selected shingle and its quantized weight."""
        count = self._multipliers.shape[1]
        min_scores = np.full(count, np.inf, np.float32)
        selected = np.zeros(count, np.uint64)
        sample_indices = np.arange(count)
        for start in range(0, len(hashes), SAMPLED_AT_ONCE):
            batch = slice(start, start + SAMPLED_AT_ONCE)
            seeds = (arrays.splitmix64(hashes[batch] + self._salts) >> 32).astype(
                np.uint32
            ) | 1
            # Five uniform variates per (sample, shingle) pair, identical across documents.
            uniform = (self._multipliers * seeds[:, None, :]).astype(
                np.float32
            ) * np.float32(0.9999999 / 2**32)
            rate = -np.log(uniform[0] * uniform[1])
            scale = -np.log(uniform[2] * uniform[3])
            phase = uniform[4]
            quantized = np.floor(np.log(weights[batch]) / rate + phase)
            scores = np.log(scale) - rate * (quantized - phase + 1)
            min_indices = scores.argmin(axis=1)
            selected_quantized = (
                quantized[sample_indices, min_indices].astype(np.int64).view(np.uint64)
            )
            selected = np.where(
                scores[sample_indices, min_indices] < min_scores,
                hashes[batch][min_indices] + selected_quantized,
                selected,
            )
            min_scores = np.minimum(min_scores, scores[sample_indices, min_indices])
        return arrays.splitmix64(selected)


def _build_vectors(
    block: shingles.WeightedShingles,
    threshold: float,
    sampler: MinHashSampler,
    band_rows: int,
) -> pa.Table:
    """Build rows in the ``VECTORS`` schema for documents with enough shared weight to have a near duplicate."""
    weights = block.weights.astype(np.float32)
    starts = block.offsets[:-1]
    shared_weight = np.add.reduceat(weights * block.is_shared, starts, dtype=float)
    private_weight = np.add.reduceat(weights * ~block.is_shared, starts, dtype=float)
    is_eligible = shared_weight >= (threshold - ROUNDING) * (
        shared_weight + private_weight
    )
    band_keys = []
    for row in np.flatnonzero(is_eligible):
        doc_slice = slice(starts[row], block.offsets[row + 1])
        hashes = block.hashes[doc_slice]
        keep_mask = block.is_shared[doc_slice].copy()
        doc_weights = weights[doc_slice].copy()
        if private_weight[row]:
            placeholder_index = keep_mask.argmin()
            keep_mask[placeholder_index], doc_weights[placeholder_index] = (
                True,
                private_weight[row],
            )
        signature = sampler.sample(hashes[keep_mask], doc_weights[keep_mask])
        positional_hashes = arrays.splitmix64(
            signature + np.arange(len(signature), dtype=np.uint64)
        )
        band_keys.append(
            positional_hashes.reshape(-1, band_rows).sum(axis=1).view(np.int64)
        )

    keep_mask = block.is_shared & np.repeat(is_eligible, np.diff(block.offsets))
    offsets = arrays.lengths_to_offsets(
        np.add.reduceat(keep_mask, starts, dtype=int)[is_eligible]
    )
    columns = {
        "doc_id": block.doc_ids[is_eligible],
        "shared": shared_weight[is_eligible],
        "private": private_weight[is_eligible],
        # Feature hashes only need to be distinct within a pair of documents, so 32 bits are enough.
        "features": arrays.pack(block.hashes[keep_mask].astype(np.uint32), offsets),
        "weights": arrays.pack(weights[keep_mask], offsets),
        "bands": pa.array(band_keys, pa.list_(pa.int64())),
    }
    return pa.table(columns)


def _find_duplicate_classes(
    vectors: DataFrame,
    verify_links: Callable[[DataFrame, DataFrame], DataFrame],
    threshold: float,
) -> DataFrame:
    """Map each linked document to the smallest id in its class, omitting the document with that id."""
    summaries = _summarize_vectors(vectors)
    members = _bucket_members(
        summaries.where(F.col("doc_id") == F.col("first")), threshold
    )
    initial_components = connected_components(
        verify_links(_assign_to_leaders(members), vectors)
    )
    remaining_links = verify_links(
        _assign_unresolved_members(members, initial_components), vectors
    )
    return connected_components(
        summaries.select("doc_id", "first")
        .union(initial_components)
        .union(remaining_links)
    )


def _summarize_vectors(vectors: DataFrame) -> DataFrame:
    """Return each document's ``bands``, ``size``, ``oddness`` and ``first``, without the vector itself.

    ``oddness`` is the private fraction of the weight; ``first`` is the smallest id with an identical vector.
    """
    # A private weight is unique to its document, so only vectors without one can be identical.
    discriminator = F.when(
        F.col("private") > 0, F.col("doc_id").cast("string")
    ).otherwise("")
    summaries = vectors.select(
        "doc_id",
        "bands",
        (F.length("features") / 4 + F.size("bands")).cast("bigint").alias("size"),
        (F.col("private") / (F.col("shared") + F.col("private"))).alias("oddness"),
        F.sha2(
            F.concat("features", "weights", discriminator.cast("binary")), 256
        ).alias("vector"),
    )
    representatives = summaries.groupBy("vector").agg(F.min("doc_id").alias("first"))
    return materialize(
        skew.attach(summaries, representatives, ["vector"]).drop("vector")
    )


def _bucket_members(summaries: DataFrame, threshold: float) -> DataFrame:
    """Return the members of LSH buckets with multiple documents, pruning those that cannot reach the threshold.

    The ``leader`` is the member with the lowest private fraction, which is likely the original text.
    """
    entries = summaries.select(
        "doc_id", "size", "oddness", F.explode("bands").alias("bucket")
    )
    leader = F.min(F.struct("oddness", "doc_id", "size")).alias("leader")
    leaders = (
        entries.groupBy("bucket")
        .agg(leader, F.count("*").alias("count"))
        .where("count > 1")
        .drop("count")
    )
    # Upper bound on similarity: the union includes both private weights, and the overlap cannot exceed either shared weight.
    private_to_shared = sum(
        F.try_divide(col_name, 1 - F.col(col_name))
        for col_name in ("oddness", "leader.oddness")
    )
    is_prunable = (threshold - 2 * ROUNDING) * (1 + private_to_shared) > 1
    return materialize(
        skew.attach(entries, leaders, ["bucket"])
        .where(~is_prunable.eqNullSafe(True))
        .drop("oddness")
    )


def _assign_to_leaders(members: DataFrame) -> DataFrame:
    """Group each document under its leader with the lowest private fraction. The leader is the group's only probe."""
    followers = (
        members.groupBy("doc_id", "size")
        .agg(F.min("leader").alias("leader"))
        .where("doc_id != leader.doc_id")
    )
    stack_expr = "stack(2, doc_id, size, false, leader.doc_id, leader.size, true) AS (doc_id, size, is_probe)"
    return (
        followers.selectExpr("leader.doc_id AS group", stack_expr)
        .distinct()
        .withColumn("label", F.col("doc_id"))
    )


def _assign_unresolved_members(members: DataFrame, components: DataFrame) -> DataFrame:
    """Group the members of buckets that still span multiple classes by leader. Members outside its class are probes."""
    labelled = members.join(components.toDF("doc_id", "label"), "doc_id", "left")
    labelled = labelled.withColumns(
        {"group": F.col("leader.doc_id"), "label": F.coalesce("label", "doc_id")}
    )
    labelled = materialize(labelled.drop("leader"))
    leader_label = F.min(
        F.when(F.col("doc_id") == F.col("group"), F.col("label"))
    ).alias("leading")
    buckets = labelled.groupBy("bucket").agg(
        leader_label, (F.min("label") != F.max("label")).alias("is_mixed")
    )
    unresolved = skew.attach(
        labelled, buckets.where("is_mixed").drop("is_mixed"), ["bucket"]
    )
    is_probe = (F.col("label") != F.col("leading")).alias("is_probe")
    return unresolved.select("group", "doc_id", "size", "label", is_probe).distinct()


def _verified_links(
    seats: DataFrame, vectors: DataFrame, threshold: float, tile_shingles: int
) -> DataFrame:
    """Compare each ``group``'s probes with its members of a different ``label`` and return links that merge labels."""
    seats = materialize(seats)
    grid_sizes = seats.groupBy("group").agg(
        F.ceil(F.sum(F.when(F.col("is_probe"), F.col("size"))) / tile_shingles).alias(
            "rows"
        ),
        F.ceil(F.sum("size") / tile_shingles).alias("columns"),
    )
    # Tiles form a grid. Each member is replicated to every tile in its column, and each probe also to every tile in its row.
    num_rows = F.col("rows")
    num_columns = F.col("columns")
    row = F.pmod(F.xxhash64("doc_id"), num_rows)
    column = F.pmod(F.xxhash64("doc_id", F.lit(1)), num_columns)
    column_tiles = F.sequence(column, num_rows * num_columns - 1, num_columns)
    row_tiles = F.when(
        F.col("is_probe"),
        F.sequence(row * num_columns, row * num_columns + num_columns - 1),
    ).otherwise(column_tiles)
    tiled = skew.attach(seats, grid_sizes, ["group"]).withColumn(
        "tile", F.explode(F.array_union(column_tiles, row_tiles))
    )
    tiled = tiled.select(
        "group",
        "tile",
        "doc_id",
        "label",
        (F.col("is_probe") & (F.floor(F.col("tile") / num_columns) == row)).alias(
            "is_probe"
        ),
        (F.col("tile") % num_columns == column).alias("is_member"),
    )

    def link_tile(tile: pa.Table) -> pa.Table:
        return _link_tile(tile, threshold - ROUNDING)

    # The leader of a very large group appears in all its tiles, so salt the join to spread that hot key across tasks.
    hot_keys = skew.find_hot_keys(tiled.groupBy("doc_id").count(), ["doc_id"])
    tiled_vectors = skew.salted_join(
        tiled, vectors, ["doc_id"], "inner", hot_keys, salt=F.hash("group", "tile")
    )
    return tiled_vectors.groupBy("group", "tile").applyInArrow(
        link_tile, "one bigint, other bigint"
    )


def _link_tile(tile: pa.Table, threshold: float) -> pa.Table:
    """Return a spanning forest of the tile's links, skipping comparisons of already connected pairs."""
    doc_ids = tile["doc_id"].to_numpy()
    labels = tile["label"].to_numpy().copy()
    shared_weight = tile["shared"].to_numpy()
    total_weight = shared_weight + tile["private"].to_numpy()
    is_member = tile["is_member"].to_numpy()
    bands = (
        tile["bands"].combine_chunks().flatten().to_numpy().reshape(len(doc_ids), -1)
    )
    features, offsets = arrays.unpack(tile["features"], np.uint32)
    weights, _ = arrays.unpack(tile["weights"], np.float32)
    unique_features, features = np.unique(features, return_inverse=True)
    sizes = np.diff(offsets)
    dense_probe = np.zeros(len(unique_features), np.float32)
    links = []

    for probe in np.flatnonzero(tile["is_probe"].to_numpy()):
        # Minimum overlap at which the similarity, overlap / (sum of both totals - overlap), reaches the threshold.
        min_overlap = (total_weight + total_weight[probe]) * threshold / (1 + threshold)
        candidates = np.flatnonzero(
            is_member
            & (labels != labels[probe])
            & (np.minimum(shared_weight, shared_weight[probe]) >= min_overlap)
        )
        candidates = candidates[(bands[candidates] == bands[probe]).any(axis=1)]
        probe_slice = slice(offsets[probe], offsets[probe + 1])
        candidate_indices = arrays.concat_ranges(offsets[candidates], sizes[candidates])
        dense_probe[features[probe_slice]] = weights[probe_slice]
        min_weights = np.minimum(
            dense_probe[features[candidate_indices]], weights[candidate_indices]
        )
        dense_probe[features[probe_slice]] = 0
        overlaps = np.add.reduceat(
            min_weights, arrays.lengths_to_offsets(sizes[candidates])[:-1], dtype=float
        )
        matches = candidates[overlaps >= min_overlap[candidates]]
        matched_labels, first_indices = np.unique(labels[matches], return_index=True)
        links += [
            (doc_ids[probe], match_id) for match_id in doc_ids[matches[first_indices]]
        ]
        labels[np.isin(labels, matched_labels)] = labels[probe]
    return pa.table(
        list(np.array(links, np.int64).reshape(-1, 2).T), names=["one", "other"]
    )
