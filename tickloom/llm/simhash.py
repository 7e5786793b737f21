"""SimHash fingerprints (Charikar, 2002) and neighbour search by Hamming distance (Manku et al., 2007).

Implemented entirely with native Spark expressions; no Python runs on the executors.
"""

import math
from collections.abc import Sequence
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.operators import skew
from tickloom.sources.scratch import materialize

FINGERPRINT_BITS = 64
SEPARATOR_PATTERN = r"[^\p{L}\p{M}\p{N}]+"
# Longer words are rarer and more informative, so terms are weighted by byte length up to this cap.
MAX_TERM_WEIGHT = 12
# Packs the weight sums of two bit positions into one 64-bit sum. A text is under 2**31 bytes, so neither lane overflows.
TWO_LANE_MULTIPLIER = 2**32 + 1
MAX_TABLES = 256


def compute_fingerprints(
    documents: DataFrame, keys: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the ``keys`` columns and a 64-bit SimHash ``fingerprint`` of ``text``.

    Each bit is a length-weighted majority vote over the hashes of the distinct lowercased words; a tie
    gives 0. No corpus statistics are used, so identical texts always get identical fingerprints. A null
    text, or one without letters or digits, gets 0. Rows with the same keys are aggregated together, so
    repeating a row does not change its fingerprint.
    """
    words = F.array_distinct(
        F.split(F.lower(F.coalesce("text", F.lit(""))), SEPARATOR_PATTERN)
    )
    key_aliases = [f"key_{i}" for i in range(len(keys))]
    terms = documents.select(*keys, F.explode(words)).toDF(*key_aliases, "term")
    weight = F.least(F.octet_length("term"), F.lit(MAX_TERM_WEIGHT)).cast("bigint")
    hashed = terms.select(
        *key_aliases, F.xxhash64("term").alias("hash"), weight.alias("weight")
    )
    lane_sum_exprs = (
        f"sum((shiftrightunsigned(hash, {bit}) & {TWO_LANE_MULTIPLIER}) * weight) AS votes_{bit}"
        for bit in range(32)
    )
    votes = hashed.groupBy(*key_aliases).agg(
        F.sum("weight").alias("total"), *map(F.expr, lane_sum_exprs)
    )
    bit_weight_exprs = [
        *(f"votes_{bit} & {2**32 - 1}" for bit in range(32)),
        *(f"votes_{bit} >> 32" for bit in range(32)),
    ]
    fingerprint_expr = " | ".join(
        f"if(2 * ({bit_weight}) > total, shiftleft(1L, {bit}), 0L)"
        for bit, bit_weight in enumerate(bit_weight_exprs)
    )
    return votes.select(*key_aliases, F.expr(fingerprint_expr)).toDF(
        *keys, "fingerprint"
    )


def hamming_distance(left: Column, right: Column) -> Column:
    """Return the number of bits in which two fingerprints differ."""
    return F.bit_count(left.bitwiseXOR(right))


def hamming_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching bits: 1 for identical texts and about 0.5 for unrelated ones."""
    return 1 - hamming_distance(left, right) / FINGERPRINT_BITS


def neighbours(
    fingerprints: DataFrame, radius: int = 3, chunk_size: int = 512
) -> DataFrame:
    """Return each ``fingerprint`` with a ``near`` array of the other fingerprints within Hamming distance ``radius``.

    A fingerprint may have several rows, which together list each neighbour exactly once; one without
    neighbours has no rows. Duplicates and nulls are dropped first.

    The bits are split into blocks, and a neighbour can differ in at most ``radius`` of them. There is one
    table per combination of matching blocks, keyed by those blocks; masking the other blocks is equivalent
    to permuting them to the end in a sorted table. Large buckets are split into chunks and compared across tasks.
    """
    distinct_fingerprints = materialize(
        fingerprints.select("fingerprint")
        .where(F.col("fingerprint").isNotNull())
        .distinct()
    )
    masks = F.array(
        *(
            F.lit(mask).cast("bigint")
            for mask in choose_table_masks(radius, distinct_fingerprints.count())
        )
    )
    entries = distinct_fingerprints.select(
        "fingerprint", F.posexplode(masks).alias("table", "mask")
    )
    entries = entries.select(
        "fingerprint",
        "table",
        F.col("fingerprint").bitwiseAND(F.col("mask")).alias("key"),
    )
    bucket_keys = ["table", "key"]
    collision_buckets = materialize(
        entries.groupBy(*bucket_keys).count().where(F.col("count") > 1)
    )
    hot_keys = skew.find_hot_keys(collision_buckets, bucket_keys)
    candidates = skew.salted_join(
        entries,
        collision_buckets,
        bucket_keys,
        "inner",
        hot_keys,
        salt=F.hash("fingerprint"),
    )
    candidates = candidates.withColumn("chunks", F.ceil(F.col("count") / chunk_size))
    chunked = candidates.withColumn(
        "chunk", F.pmod(F.xxhash64("fingerprint"), F.col("chunks"))
    )
    chunk_keys = [*bucket_keys, "chunk"]
    chunks = materialize(
        chunked.groupBy(*chunk_keys, "chunks").agg(
            F.collect_list("fingerprint").alias("members")
        )
    )

    replicated_chunks = chunks.withColumn(
        "chunk", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1))
    )
    chunk_pairs = replicated_chunks.join(
        chunks.select(*chunk_keys, F.col("members").alias("hosts")), chunk_keys
    )
    fingerprint = F.col("fingerprint")

    def is_first_table_match(candidate: Column) -> Column:
        table_matches = F.transform(
            masks, lambda mask: fingerprint.bitwiseXOR(candidate).bitwiseAND(mask) == 0
        )
        return hamming_distance(fingerprint, candidate).between(1, radius) & (
            F.array_position(table_matches, True) == F.col("table") + 1
        )

    probes = chunk_pairs.select(
        "table", "hosts", F.explode("members").alias("fingerprint")
    )
    return probes.select(
        "fingerprint", F.filter("hosts", is_first_table_match).alias("near")
    ).where(F.size("near") > 0)


def choose_table_masks(radius: int, fingerprint_count: int) -> list[int]:
    """Return masks for the fewest tables whose keys rarely collide among ``fingerprint_count`` unrelated fingerprints."""
    if not 0 <= radius < FINGERPRINT_BITS:
        raise ValueError(f"radius must be from 0 to {FINGERPRINT_BITS - 1}")
    block_count = radius + 1
    while (
        FINGERPRINT_BITS * (block_count - radius) / block_count
        < math.log2(fingerprint_count + 1) + 4
        and math.comb(block_count + 1, radius) <= MAX_TABLES
    ):
        block_count += 1
    block_masks = [
        2 ** (FINGERPRINT_BITS * (block + 1) // block_count)
        - 2 ** (FINGERPRINT_BITS * block // block_count)
        for block in range(block_count)
    ]
    unsigned_masks = (
        reduce(int.__or__, combination)
        for combination in combinations(block_masks, block_count - radius)
    )
    return [
        mask - 2**FINGERPRINT_BITS if mask >= 2 ** (FINGERPRINT_BITS - 1) else mask
        for mask in unsigned_masks
    ]


def count_neighbours(fingerprints: DataFrame, radius: int = 3) -> DataFrame:
    """Return the distinct neighbour count and ``nearest_distance`` for each ``fingerprint`` that has neighbours."""
    fingerprint = F.col("fingerprint")
    min_distance = F.array_min(
        F.transform("near", lambda neighbour: hamming_distance(fingerprint, neighbour))
    )
    grouped = neighbours(fingerprints, radius).groupBy("fingerprint")
    return grouped.agg(
        F.sum(F.size("near")).alias("neighbours"),
        F.min(min_distance).alias("nearest_distance"),
    )


def compare_edits(pairs: DataFrame) -> DataFrame:
    """Compare each document's fingerprint with its edited version and with another document, to help tune the radius.

    Input rows have ``doc_id``, ``text``, its ``edited`` version, and ``next_id``, the other document's id. The result
    has ``n_chars``, ``edited_sha256``, both fingerprints in hex, the similarities ``near_edited`` and
    ``near_next``, and the number of ``neighbours``. Null texts are treated as empty and rows are deduplicated.
    A null id is treated like any other id. A ``next_id`` with several texts resolves to its minimum fingerprint,
    and an unknown one to null.
    """
    text, edited = (
        F.coalesce(name, F.lit("")).alias(name) for name in ("text", "edited")
    )
    rows = pairs.select("doc_id", "next_id", text, edited)
    keys = ["doc_id", "next_id", "n_chars", "pair"]
    unpivot_expr = "stack(2, NULL, text, sha2(edited, 256), edited) AS (edit, text)"
    versions = rows.selectExpr(
        *keys[:2],
        "bigint(length(text)) AS n_chars",
        "xxhash64(text, edited) AS pair",
        unpivot_expr,
    )
    is_edit = F.col("edit").isNotNull()
    fingerprint = F.col("fingerprint")
    edited_fingerprint = F.col("edited")
    fingerprints = (
        compute_fingerprints(versions, [*keys, "edit"])
        .groupBy(*keys)
        .agg(
            F.max("edit").alias("edited_sha256"),
            F.max(F.when(~is_edit, fingerprint)).alias("fingerprint"),
            F.max(F.when(is_edit, fingerprint)).alias("edited"),
        )
    )
    fingerprints = materialize(fingerprints)
    next_fingerprints = fingerprints.groupBy(F.col("doc_id").alias("next_id")).agg(
        F.min(fingerprint).alias("following")
    )
    rows = skew.attach(fingerprints, next_fingerprints, ["next_id"], "left")
    return skew.attach(
        rows, count_neighbours(fingerprints), ["fingerprint"], "left"
    ).select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        F.format_string("%016x", fingerprint).alias("fingerprint"),
        F.format_string("%016x", edited_fingerprint).alias("edited_fingerprint"),
        hamming_similarity(fingerprint, edited_fingerprint).alias("near_edited"),
        hamming_similarity(fingerprint, F.col("following")).alias("near_next"),
        F.coalesce("neighbours", F.lit(0)).alias("neighbours"),
    )
