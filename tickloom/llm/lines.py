"""Remove boilerplate lines shared by many documents, such as menus, cookie notices and licenses.

Lines are counted by hash, so their text is never shuffled, and only the positions to drop are
joined back to each document. All steps use native Spark expressions.
"""

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.llm import arrays
from tickloom.operators import skew
from tickloom.sources.scratch import materialize

# The text hash distinguishes rows with duplicate or null ids.
_DOCUMENT_KEY = ["doc_id", "text_hash"]
_OUTPUT_COLUMNS = ("doc_id", "text", "n_lines", "n_dropped")


def drop_common_lines(
    documents: DataFrame,
    *,
    min_documents: int = 10,
    min_chars: int = 1,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Drop common lines and return ``doc_id``, the remaining ``text``, the original ``n_lines`` and ``n_dropped``.

    Text is split on line feeds. Lines are compared after trimming ASCII whitespace and lowercasing
    A to Z. A normalized line that has at least ``min_chars`` code points and appears in at least
    ``min_documents`` documents is removed from all of them. Other lines keep their content and order.

    Null or empty text counts as one empty line, and text that loses all its lines becomes empty. A line
    counts once per document. Rows with the same id and text count as one document, but each produces
    its own output row. A null id is treated like any other id, and empty input gives empty output.
    Text is never truncated, and time and memory are linear in its length.

    Columns named in ``keep`` are passed through unchanged, which avoids a later join with the texts,
    unless they collide with an output column. Other columns are ignored regardless of their names.
    """
    passthrough_names = {
        f"kept_{index}": name
        for index, name in enumerate(keep)
        if name.lower() not in _OUTPUT_COLUMNS
    }
    passthrough_cols = (
        F.col(name).alias(alias) for alias, name in passthrough_names.items()
    )
    df = documents.select(
        "doc_id", arrays.sanitize_text().alias("text"), *passthrough_cols
    )
    df = df.withColumn("text_hash", F.xxhash64("text"))
    lines_df = materialize(_hash_lines(df, min_chars))
    doc_counts_df = (
        lines_df.select("line_hash", *_DOCUMENT_KEY)
        .distinct()
        .groupBy("line_hash")
        .count()
    )
    common_lines_df = doc_counts_df.where(F.col("count") >= min_documents).select(
        "line_hash"
    )
    # Each group is one document, so its size is bounded by that document's line count.
    dropped_by_doc = skew.attach(
        lines_df, common_lines_df, ["line_hash"], "left_semi"
    ).groupBy(*_DOCUMENT_KEY)
    joined_df = skew.attach(
        df,
        dropped_by_doc.agg(F.collect_set("position").alias("dropped")),
        _DOCUMENT_KEY,
        "left",
    )
    return (
        _reassemble_documents(joined_df)
        .select(*_OUTPUT_COLUMNS, *passthrough_names)
        .toDF(*_OUTPUT_COLUMNS, *passthrough_names.values())
    )


def _hash_lines(df: DataFrame, min_chars: int) -> DataFrame:
    """Return the ``position`` and hash of each line of at least ``min_chars``. At 128 bits, collisions are negligible."""
    lines_df = df.select(
        *_DOCUMENT_KEY, F.posexplode(F.split("text", "\n")).alias("position", "line")
    )
    stripped = F.btrim("line", F.lit(arrays.WHITESPACE_BYTES.decode()))
    line_hash = F.substring(F.unhex(F.sha2(_lower_ascii(stripped), 256)), 1, 16)
    return lines_df.where(F.length(stripped) >= min_chars).select(
        *_DOCUMENT_KEY, "position", line_hash.alias("line_hash")
    )


def _lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters only. ``lower`` is much faster than ``translate``, but is safe only for pure ASCII text."""
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(
        translated
    )


def _reassemble_documents(df: DataFrame) -> DataFrame:
    split_df = df.withColumns(
        {"lines": F.split("text", "\n"), "gone": F.coalesce("dropped", F.array())}
    ).drop("text")
    kept_positions = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "gone")
    return split_df.select(
        "*",
        F.array_join(
            F.transform(kept_positions, lambda position: F.get("lines", position)), "\n"
        ).alias("text"),
        F.size("lines").cast("bigint").alias("n_lines"),
        F.size("gone").cast("bigint").alias("n_dropped"),
    )
