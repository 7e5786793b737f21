"""Test the impact-ordered index against brute-force scoring of every row."""

import math

import numpy as np
import pyarrow as pa
import pytest

from tests.comparing import assert_same_rows
from tests.llm.invented_texts import with_conflicting_columns
from tickloom.llm import queries, search


def brute_force(rows, is_query, k):
    vectors = [
        (vec_id, [math.floor(256 * x) for x in vector])
        for vec_id, vector in rows
        if vec_id is not None
        and vector is not None
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
    scores_by_query = {}
    for query_id, query in (row for row in vectors if is_query(row[0])):
        for vec_id, vector in (row for row in vectors if row[0] != query_id):
            score = sum(x * y for x, y in zip(query, vector, strict=False))
            scores = scores_by_query.setdefault(query_id, {})
            scores[vec_id] = max(score, scores.get(vec_id, score))
    return [
        (query_id, rank, *hit)
        for query_id, scores in scores_by_query.items()
        for rank, hit in enumerate(
            sorted(scores.items(), key=lambda hit: (-hit[1], hit[0]))[:k], 1
        )
    ]


def top_k(spark, rows, k, **index_options):
    df = with_conflicting_columns(
        spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    )
    vectors = search.quantize_embeddings(df)
    return search.ImpactIndex.build(vectors, **index_options).top_k(
        vectors.where("vec_id % 5 = 0"), k, block_rows=25
    )


@pytest.mark.parametrize("in_tiles", [False, True])
def test_results_are_exact_with_ties_duplicates_and_edge_case_vectors(
    spark, request, in_tiles
):
    if in_tiles:
        request.getfixturevalue("tight_limits")
    rng = np.random.default_rng(1)
    rows = list(enumerate(rng.normal(size=(300, 12)).round(1).tolist()))
    rows += [(vec_id, rows[0][1]) for vec_id in range(300, 450)]
    rows += [
        (450, [0.0] * 12),
        (455, []),
        (460, [9.0, -9.0]),
        (461, [0.5] * 20),
        (465, [1e4] * 12),
        rows[7],
    ]
    rows += [
        (470, None),
        (475, [None] * 12),
        (480, [math.nan] * 12),
        (485, [-math.inf] * 12),
        (None, [1.0] * 12),
    ]
    rows += [(10, [3.0] * 12), (11, [-3.0] * 12)]
    assert_same_rows(
        top_k(spark, rows, 4, shard_rows=120),
        brute_force(rows, lambda vec_id: vec_id % 5 == 0, 4),
    )


@pytest.mark.parametrize(
    "rows", [[], [(0, [1.0])], [(0, [0.0]), (1, [0.0]), (2, [0.0])], [(0, []), (5, [])]]
)
def test_handles_fewer_than_k_rows(spark, rows):
    assert_same_rows(
        top_k(spark, rows, 5), brute_force(rows, lambda vec_id: vec_id % 5 == 0, 5)
    )


def test_pruning_keeps_top_k_and_leaves_few_candidates_to_rescore():
    matrix = np.floor(np.random.default_rng(2).normal(size=(4000, 32)) * 40).astype(
        np.int64
    )
    table = pa.table(
        {"shard": [0] * 4000, "vec_id": range(4000), "vector": matrix.tolist()}
    )
    shard = search.IndexShard(search._build_shard_index(table))
    for query_id in range(40):
        candidates = shard.possible_members(matrix[query_id], query_id, 5)
        assert set(np.argsort(-(matrix @ matrix[query_id]))[:5]) - {query_id} <= set(
            candidates
        )
        assert len(candidates) <= 4000 * search.RESCORE_FRACTION
    with pytest.raises(OverflowError):
        shard.possible_members(np.full(32, 2**60), 0, 5)


def test_nearest_vectors_match_sql(spark, sample_dir, run_sql):
    assert_same_rows(
        queries.nearest_vectors(spark, sample_dir),
        run_sql(queries.NEAREST_VECTORS_SQL, "embeddings"),
    )


def test_dense_search_skips_postings_and_does_not_shuffle_index(
    spark, large_sample_dir
):
    vectors = search.quantize_embeddings(
        queries.load(spark, large_sample_dir, "embeddings")
    )
    index = search.ImpactIndex.build(vectors)
    query_vectors = vectors.where("vec_id % 50 = 0")
    shard = search.IndexShard(index.shards.toArrow())
    for vec_id, vector in query_vectors.collect():
        shard.possible_members(np.array(vector), vec_id, 5)
    assert shard.postings_read <= 0.85 * query_vectors.count() * len(shard.postings)
    assert (
        index.top_k(query_vectors, 5)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("Exchange")
        == 1
    )
