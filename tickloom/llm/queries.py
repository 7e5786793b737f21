"""Queries that run the operators with default parameters on the tables in a data directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.llm import (
    alignment,
    bpe,
    filter_audit,
    language,
    lines,
    minhash,
    mixing,
    ppm,
    quality,
    search,
    warc,
)
from tickloom.llm.tokenizer_pair import TokenizerPair
from tickloom.operators import skew
from tickloom.sources.scratch import create_scratch_folder

WORD_VOCABULARY_FILE = "word_bpe_49k.json"
ALIGNMENT_VOCABULARY_FILES = ("byte_bpe_50k.json", "piece_bpe_32k.model")
# Single-letter codes that identify the text filters in the audit report.
FILTER_LETTERS = {
    "short": "A",
    "repetitive": "B",
    "shouting": "C",
    "symbols": "D",
    "copy": "E",
}
# Sampling weights at the start, middle and end of training. Their means are 5, 2 and 1: high-weight sources
# dominate early, medium-weight sources peak halfway, and low-weight sources ramp up towards the end.
CURRICULUM = ((7.0, 5.0, 3.0), (1.0, 3.0, 1.0), (0.5, 1.0, 1.5))


def load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def in_fold(fold: int, num_folds: int) -> Column:
    """Return a non-null fold membership predicate, based on a CRC32 of ``doc_id`` so any engine can reproduce it."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def load_word_vocabulary(tokenizer_dir: str | None = None) -> bpe.Vocabulary:
    """Load the BPE vocabulary with end-of-word markers from ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    return bpe.Vocabulary.from_file(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], WORD_VOCABULARY_FILE)
    )


def load_tokenizer_pair(tokenizer_dir: str | None = None) -> TokenizerPair:
    """Load the byte-level and SentencePiece tokenizers from ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    directory = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return TokenizerPair.from_files(
        *(os.path.join(directory, name) for name in ALIGNMENT_VOCABULARY_FILES)
    )


def fit_language_identifier(documents: DataFrame) -> language.LanguageIdentifier:
    """Fit a language identifier, holding out the third of four folds."""
    return language.fit(documents.where(~in_fold(2, 4)))


def fit_quality_classifier(
    documents: DataFrame, labels: DataFrame
) -> quality.RuleEnsemble:
    """Fit a quality classifier, holding out the labels of the second of three folds."""
    return quality.fit(documents, labels.where(~in_fold(1, 3)))


def plan_curriculum(sizes: DataFrame) -> mixing.MixPlan:
    """Plan a mix with the same word count as the corpus, assigning ``CURRICULUM`` schedules to sources round-robin."""
    return mixing.plan_mix(
        sizes, mixing.assign_schedules_round_robin(sizes, CURRICULUM)
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 inner-product matches for every 50th embedding, with components quantised to steps of 1/256."""
    vectors = search.quantize_embeddings(load(spark, data_dir, "embeddings"))
    return search.ImpactIndex.build(vectors).top_k(
        vectors.where(F.col("vec_id") % 50 == 0), k=5
    )


NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, v.vec_id, list_inner_product(q.vector, v.vector)::BIGINT AS score
    FROM vectors q JOIN vectors v ON v.vec_id <> q.vec_id WHERE q.vec_id % 50 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scores QUALIFY rank <= 5
"""


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives (duplicates as revisit records), read them back and summarise each page."""
    archive_dir = create_scratch_folder(spark, "archives")
    warc.write_warc(load(spark, data_dir, "pages"), archive_dir)
    return warc.summarize_pages(warc.read_warc(spark, archive_dir))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's size, source size and target, sampled word count (``taken``) and first stream position."""
    sizes = mixing.document_sizes(load(spark, data_dir, "documents"))
    targets, stream = plan_curriculum(sizes)
    usage = stream.groupBy("doc_id", "source").agg(
        F.sum("size").alias("taken"), F.min("position").alias("first_due")
    )
    joined = skew.attach(
        skew.join_on(sizes, usage, ["doc_id", "source"], "left"), targets, ["source"]
    )
    return joined.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "first_due"
    ).fillna({"taken": 0})


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality, and whether its label was held out from training."""
    documents = load(spark, data_dir, "documents")
    scored = fit_quality_classifier(documents, load(spark, data_dir, "labels")).score(
        documents.select("doc_id", "text")
    )
    predicted = (F.col("score") >= 0.5).cast("int")
    return scored.select(
        "doc_id", in_fold(1, 3).alias("held_out"), "score", predicted.alias("predicted")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster, identified by the cluster's smallest id."""
    return minhash.near_duplicate_classes(load(spark, data_dir, "documents"))


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language, the confidence score, and whether it was rejected as a poor fit."""
    documents = load(spark, data_dir, "documents")
    predictions = documents.select(
        "doc_id", fit_language_identifier(documents).predict().alias("found")
    )
    return predictions.select(
        "doc_id",
        in_fold(2, 4).alias("held_out"),
        F.col("found.lang").alias("lang_pred"),
        "found.score",
        "found.cross_entropy",
        "found.rejected",
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded text."""
    return digest_tokens(load(spark, data_dir, "documents"))


def digest_tokens(documents: DataFrame) -> DataFrame:
    return bpe.round_trip(documents, load_word_vocabulary()).select(
        "doc_id",
        (F.length("packed_ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("packed_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under word unigram and PPM models trained on six of seven folds."""
    documents = load(spark, data_dir, "documents")
    held_out = in_fold(2, 7)
    return ppm.ppm_and_unigram_scores(documents, ~held_out).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "n_bytes",
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines found in ten or more documents; return total and dropped line counts and the cleaned text's digest."""
    cleaned = lines.drop_common_lines(load(spark, data_dir, "documents"))
    return cleaned.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


DEDUPLICATED_LINES_SQL = r"""
WITH split AS (
    SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents
), placed AS (
    SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS position FROM split
), keyed AS (
    SELECT *, translate(regexp_replace(line, '^[ \t-\r]+|[ \t-\r]+$', '', 'g'),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM placed
), judged AS (
    SELECT *, key <> '' AND count(DISTINCT doc_id) OVER (PARTITION BY key) >= 10 AS goes FROM keyed
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (goes) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY position) FILTER (NOT goes), '')) AS kept_sha256
FROM judged GROUP BY doc_id
"""


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what each of five text filters removes per source and filter order, including good and toxic documents."""
    failures = filter_audit.flag_text_failures(
        load(spark, data_dir, "documents")
    ).withColumnsRenamed(FILTER_LETTERS)
    labels = {"good": F.col("quality") == 1, "toxic": F.col("toxic") == 1}
    labelled = filter_audit.with_labels(
        failures, load(spark, data_dir, "labels"), **labels
    )
    report = filter_audit.audit_filter_orders(
        labelled, list(FILTER_LETTERS.values()), "source", list(labels)
    )
    return report.withColumn("filter_order", F.array_join("filter_order", "")).drop(
        "filter"
    )


def token_alignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each document's byte-level and SentencePiece tokens and score how common those links are in the corpus."""
    aligned = alignment.align(load(spark, data_dir, "documents"), load_tokenizer_pair())
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    return aligned.withColumn("groups_sha256", digest).drop("groups")
