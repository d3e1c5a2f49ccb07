"""Helpers for building small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from shoptrail.sources.tables import create_local_table

_SYLLABLES = "ba de fi go hu ka me ni po ru sa te vi wo zu".split()

# Edge cases for tokenization and Unicode handling.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "One  two\tTHREE\nfour",
    "no\u00a0break\u2003spaces \x1c\x85 stay inside",
    "É é İ ß K 𝐀 😀 中文 \x00 \ufeff ▁marked",
    "1 22 333 !!! ???",
    "x" * 5000,
    "same " * 3000,
]

# Names that operators use for their output and temporary columns.
CONFLICTING_COLUMN_NAMES = (
    "key digest node size count spans secrets rare words _spare_0 _spare_1".split()
)


def generate_words(
    rng: random.Random, num_words: int, syllables: Iterable[str] = _SYLLABLES
) -> list[str]:
    """Generate ``num_words`` random words from the given syllables."""
    syllables = list(syllables)
    return [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    ]


def make_documents_df(
    spark: SparkSession,
    texts: Mapping[int, str | None] | Iterable[tuple[int | None, str | None]],
) -> DataFrame:
    """Create a (doc_id, text) DataFrame coalesced to two partitions."""
    rows = texts.items() if isinstance(texts, Mapping) else texts
    return create_local_table(spark, rows, "doc_id bigint, text string").coalesce(2)


def with_conflicting_columns(docs_df: DataFrame) -> DataFrame:
    """Add columns whose names are likely to cause collisions or quoting errors."""
    return docs_df.withColumns(
        {name: lit("mine") for name in [*CONFLICTING_COLUMN_NAMES, "score", "a.b"]}
    )
