"""Count terms across a corpus and sum per-term values for each document.

The vocabulary grows with the corpus, so it stays in a DataFrame. Only a bounded number of the most
frequent terms is broadcast, since these would skew a join. All other terms use a shuffle join.
"""

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickloom.llm import arrays
from tickloom.sources.scratch import materialize

# A term may start at every byte, so chunks are smaller than for other operations.
CHUNK_BYTES = 2**20
# Number of buffered terms at which a task flushes its counts, and the size of each output batch.
HELD_TERMS, SENT_TERMS = 1_000_000, 2**16
MAX_BROADCAST_TERMS = 2**19
MAX_BROADCAST_TERM_BYTES = 32
FREQUENCY_BINS_PER_DOUBLING = 4


class TermSplitter(NamedTuple):
    """A function that splits texts into terms, and the Spark type of a term."""

    terms_of: Callable[[pa.Array], arrays.TermCounts]
    term_type: str


class Lookup(NamedTuple):
    """A lookup ``table`` of each ``term`` and its frequency ``seen``, the columns to sum, and the term count column name."""

    splitter: TermSplitter
    table: DataFrame
    values: Sequence[str]
    size_name: str


def count_terms(
    documents: DataFrame, splitters: Sequence[TermSplitter], is_training: Column
) -> list[DataFrame]:
    """Count terms in a single pass and return one DataFrame per splitter.

    Each has the ``term``, its frequency in all rows (``seen``) and its frequency in training rows (``count``).
    """
    term_cols = [f"term_{index}" for index in range(len(splitters))]
    term_ddl = "".join(
        f"{name} {splitter.term_type}, "
        for name, splitter in zip(term_cols, splitters, strict=True)
    )
    schema = StructType.fromDDL(f"{term_ddl}seen bigint, count bigint")
    empty_table = to_arrow_schema(schema).empty_table()

    def merge_counts(tables: list[pa.Table]) -> pa.Table:
        grouped = pa.concat_tables(tables).group_by(
            tables[0].column_names[0], use_threads=False
        )
        return grouped.aggregate([("seen", "sum"), ("count", "sum")]).rename_columns(
            tables[0].column_names
        )

    def to_output_batches(table: pa.Table) -> list[pa.RecordBatch]:
        return pa.concat_tables(
            [empty_table, table], promote_options="default"
        ).to_batches(SENT_TERMS)

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffers: list[list[pa.Table]] = [[] for _ in splitters]
        for batch in _iter_chunks(batches):
            for name, splitter, buffer in zip(
                term_cols, splitters, buffers, strict=True
            ):
                terms = splitter.terms_of(batch["text"])
                train_counts = terms.totals(
                    batch["trains"].to_numpy(zero_copy_only=False)
                )
                buffer.append(
                    pa.table(
                        {
                            name: terms.distinct,
                            "seen": terms.totals(),
                            "count": train_counts,
                        }
                    )
                )
                if sum(map(len, buffer)) > HELD_TERMS:
                    buffer[:] = [merge_counts(buffer)]
                    if len(buffer[0]) > HELD_TERMS * 2 // 3:
                        yield from to_output_batches(buffer.pop())
        for buffer in filter(None, buffers):
            yield from to_output_batches(merge_counts(buffer))

    df = documents.select(
        arrays.sanitize_text().alias("text"),
        is_training.eqNullSafe(True).alias("trains"),
    )
    grouped_counts = df.mapInArrow(count_batches, schema).groupBy(*term_cols)
    counts_df = materialize(
        grouped_counts.agg(F.sum("seen").alias("seen"), F.sum("count").alias("count"))
    )
    return [
        counts_df.select(F.col(name).alias("term"), "seen", "count").where(
            "term IS NOT NULL"
        )
        for name in term_cols
    ]


def sum_term_values(
    documents: DataFrame,
    lookups: Sequence[Lookup],
    broadcast_terms: int = MAX_BROADCAST_TERMS,
) -> DataFrame:
    """Return each row's ``doc_id`` and, per lookup, its term count and the sums of its term values.

    Documents are scanned once. Terms missing from a lookup table contribute nothing to the sums.
    """
    specs = [(lookup.splitter, lookup.values, lookup.size_name) for lookup in lookups]
    broadcast_indexes = documents.sparkSession.sparkContext.broadcast(
        [_build_search_index(lookup, broadcast_terms) for lookup in lookups]
    )

    def sum_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _iter_chunks(batches):
            columns = {"doc_id": batch["doc_id"]}
            for spec, search_index in zip(specs, broadcast_indexes.value, strict=True):
                columns |= _sum_frequent_terms(batch["text"], *spec, *search_index)
            yield pa.record_batch(columns)

    schema = "doc_id bigint" + "".join(
        f", {size_col} bigint{''.join(f', {name} double' for name in value_cols)}, "
        f"rare_{size_col} array<struct<term: {splitter.term_type}, times: bigint>>"
        for splitter, value_cols, size_col in specs
    )
    df = documents.select(
        F.col("doc_id").cast("bigint"), arrays.sanitize_text().alias("text")
    )
    partial_df = materialize(
        df.mapInArrow(sum_batches, schema).withColumn(
            "row", F.monotonically_increasing_id()
        )
    )
    broadcast_indexes.unpersist()

    sums_df = partial_df
    for _, lookup_df, value_cols, size_col in lookups:
        rare_terms_df = partial_df.select("row", F.inline(f"rare_{size_col}")).join(
            lookup_df.select("term", *value_cols), "term"
        )
        rare_sums_df = rare_terms_df.groupBy("row").agg(
            *(
                F.sum(F.col(name) * F.col("times")).alias(f"rest_{name}")
                for name in value_cols
            )
        )
        totals = {
            name: F.col(name) + F.coalesce(f"rest_{name}", F.lit(0.0))
            for name in value_cols
        }
        sums_df = sums_df.join(rare_sums_df, "row", "left").withColumns(totals)
    return sums_df.select(
        "doc_id",
        *(name for lookup in lookups for name in (lookup.size_name, *lookup.values)),
    )


def _build_search_index(lookup: Lookup, limit: int) -> tuple[np.ndarray, pa.Table]:
    """Return the sorted search keys of the most frequent terms, and their rows in the same order."""
    frequent_table = (
        _select_most_frequent(lookup.table, limit)
        .select("term", *lookup.values)
        .toArrow()
    )
    keys, order = np.unique(
        _search_keys(frequent_table["term"].combine_chunks()), return_index=True
    )
    return keys, frequent_table.take(order).combine_chunks()


def _sum_frequent_terms(
    texts: pa.Array,
    splitter: TermSplitter,
    value_cols: Sequence[str],
    size_col: str,
    sorted_keys: np.ndarray,
    frequent_table: pa.Table,
) -> dict[str, np.ndarray | pa.Array]:
    """Return each text's term count, its value sums over the terms in ``frequent_table``, and its unmatched terms."""
    terms = splitter.terms_of(texts)
    distinct_terms = pa.array(terms.distinct)
    indices = _places(distinct_terms, frequent_table["term"], sorted_keys)
    matched_values = frequent_table.select(value_cols).take(
        pa.array(indices, mask=indices < 0)
    )
    rare_indices = np.flatnonzero((indices < 0)[terms.index])
    rare_indices = rare_indices[
        np.argsort(terms.rows[rare_indices].astype(np.uint16), kind="stable")
    ]
    rare_terms = pa.StructArray.from_arrays(
        [distinct_terms.take(terms.index[rare_indices]), terms.counts[rare_indices]],
        ["term", "times"],
    )
    return {
        size_col: terms.row_sums(len(texts)).astype(np.int64),
        **{
            name: terms.row_sums(
                len(texts), matched_values[name].fill_null(0.0).to_numpy()
            )
            for name in value_cols
        },
        f"rare_{size_col}": arrays.lists(
            rare_terms,
            np.searchsorted(terms.rows[rare_indices], np.arange(len(texts) + 1)),
        ),
    }


def _iter_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield small batches, releasing unused Arrow memory before each one.

    Arrow's allocator would otherwise retain freed hash tables, and NumPy cannot reuse that memory.
    """
    for batch in arrays.split_batches(batches, CHUNK_BYTES):
        pa.default_memory_pool().release_unused()
        yield batch


def _search_keys(terms: pa.Array) -> np.ndarray:
    """Return each term's search key: the value itself for integers, otherwise its hash."""
    if pa.types.is_integer(terms.type):
        return terms.to_numpy()
    data, offsets = arrays.unpack(terms)
    return arrays.hash_spans(data, offsets[:-1], offsets[1:])


def _places(
    terms: pa.Array, vocabulary: pa.ChunkedArray, sorted_keys: np.ndarray
) -> np.ndarray:
    """Return each term's index in ``vocabulary``, or -1. Matches are checked for equality to rule out hash collisions."""
    if not len(vocabulary):
        return np.full(len(terms), -1)
    indices = np.minimum(
        np.searchsorted(sorted_keys, _search_keys(terms)), len(vocabulary) - 1
    )
    return np.where(pc.equal(vocabulary.take(indices), terms).to_numpy(), indices, -1)


def _select_most_frequent(terms_df: DataFrame, limit: int) -> DataFrame:
    """Select up to ``limit`` of the most frequent short terms, using a frequency histogram to avoid a global sort."""
    if dict(terms_df.dtypes)["term"] == "binary":
        terms_df = terms_df.where(F.length("term") <= MAX_BROADCAST_TERM_BYTES)
    frequency_bin = F.floor(F.log2("seen") * FREQUENCY_BINS_PER_DOUBLING)
    cumulative_count, selected_bins = 0, []
    for bin_id, count in sorted(
        terms_df.groupBy(frequency_bin).count().collect(), reverse=True
    ):
        cumulative_count += count
        if cumulative_count <= limit:
            selected_bins.append(bin_id)
    return terms_df.where(frequency_bin.isin(selected_bins))
