"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from layerwise.sources.layers import create_small_dataframe

# Names that the operators use for intermediate or output columns.
CONFLICTING_COLUMNS = """
    document row winner digest copies group_size kept keep_id key bytes spans start node root bucket
    size place draw block score lang_pred token_ids similarity item_id probability removed_spans
""".split()


def random_text(seed: int, num_words: int, alphabet: str = "abcdefghilmnoprstu") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(num_words)
    )


def replace_words(text: str, *positions: int) -> str:
    """Replace the word at each of the given positions with a new word."""
    return " ".join(
        f"new{i}" if i in positions else word for i, word in enumerate(text.split())
    )


def make_corpus(
    spark: SparkSession, rows: Iterable[tuple], extra_schema: str = ""
) -> DataFrame:
    """Build a three-partition corpus of id, text, any extra columns and `CONFLICTING_COLUMNS`."""
    df = create_small_dataframe(
        spark, rows, f"doc_id long, text string{extra_schema}"
    ).repartition(3)
    return df.selectExpr("*", *(f"'extra' AS {name}" for name in CONFLICTING_COLUMNS))
