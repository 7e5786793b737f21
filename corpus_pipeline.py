"""Turn raw documents into token ids in training order: filter, deduplicate, mix and encode.

Each stage takes a session, the previous stage's output and the data directory. All stages but the
last preserve the input schema, regardless of column names. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.llm import bpe, minhash, mixing, queries
from tickloom.sources.scratch import materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that have no letters or match none of the languages learned from ``lang``.

    Null and empty texts are dropped. Rows with a null ``lang`` are excluded from training but still
    classified. Each duplicate row is classified as well.
    """
    return docs.where(~queries.fit_language_identifier(docs).predict()["rejected"])


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts scored below 0.5 by a quality classifier trained on the ``labels`` table.

    A score of exactly 0.5 passes, so nothing is dropped when there are no labels. Null texts are
    scored as empty strings, and duplicate rows get the same score.
    """
    classifier = queries.fit_quality_classifier(
        docs, queries.load(spark, sf_dir, "labels")
    )
    scored_df = classifier.score(docs.select("text", F.struct("*").alias("document")))
    return scored_df.where(F.col("score") >= 0.5).select("document.*")


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near duplicates.

    Null texts and texts without words form one cluster. Rows that share an id are kept or dropped
    together, and rows with a null id are always kept.
    """
    return minhash.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sort documents into training order, downsampling or upsampling each source according to its weight.

    A null source is treated as its own source. Null texts and texts without words are dropped, and rows
    with the same id and source are sampled together. Ties in the schedule are broken by id.
    """
    return mixing.order_for_training(
        docs, queries.plan_curriculum(mixing.document_sizes(docs)).stream
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row, returning ``doc_id``, ``position``, ``token_ids`` and ``n_tokens``.

    Sort by ``position`` to get the training order. Positions are zero-based and unique, even for
    duplicate rows. Null and empty texts have no tokens.
    """
    tokens_df = bpe.encode(
        mixing.with_stored_position(docs),
        queries.load_word_vocabulary(),
        ["doc_id", "position"],
    )
    return tokens_df.withColumn("n_tokens", F.size("token_ids").cast("bigint"))


STAGES = [
    ("language_id", keep_known_languages),
    ("quality_classifier", keep_good_quality),
    ("near_dedup", keep_one_of_each_class),
    ("source_mix", mix_sources),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet."""
    docs = queries.load(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
