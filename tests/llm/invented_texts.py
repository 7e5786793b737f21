"""Synthetic test texts in artificial languages."""

import random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SYLLABLES = {
    "aa": "ka lo mi na ru se ti vo ha ne ko ma".split(),
    "bb": "sch ber un ge ich ach ei tz ür en st au".split(),
    "cc": "да не ко ми ру ст во ла пр ен то ой".split(),
}
# Null, empty, whitespace only, scripts without spaces, combining marks, special case mappings, control characters.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "x",
    "12345 !!! ---",
    "日本語のテキストには空白がない",
    "é Å Å İSTANBUL ΟΔΟΣ ǅ ẞ ﬁ",
    "a b\u0085c\u001cd e　f​g\x00h",
    "😀👩‍👩‍👧 \U0010ffff �",
]
CONFLICTING_COLUMNS = (
    "score label count size row term key hash weight block shard bucket group position epoch document found "
    "fingerprint section place number content payload vector rank held_back class_id token_ids"
).split()


def words(rng: random.Random, num_words: int, lang: str = "aa") -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]


def generate_prose(rng: random.Random, num_words: int, lang: str = "aa") -> str:
    """Generate random text with sentences of up to ten words and a few sentences per line."""
    sentences = (
        " ".join(words(rng, min(10, remaining), lang)).capitalize() + "."
        for remaining in range(num_words, 0, -10)
    )
    return "".join(sentence + rng.choice("  \n") for sentence in sentences).strip()


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with those that operators use internally."""
    return df.select(
        "*",
        *(
            F.lit("unrelated").alias(name)
            for name in CONFLICTING_COLUMNS
            if name not in df.columns
        )
    )
