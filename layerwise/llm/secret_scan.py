"""Detect secrets in a corpus using regex rules and a random forest false-positive filter.

`find_candidates` returns every potential secret. `train_secret_filter` uses a labelled subset of
these findings to learn to reject placeholders, checksums and identifiers.
"""

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise, product
from math import log2

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import CountVectorizerModel, VectorAssembler, VectorSizeHint
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, expr, lit, struct, xxhash64

from layerwise.llm.runtime import apply_sliced, map_sliced, stage, to_python_strings

# Credential patterns, most specific first. The capture group matches the secret itself.
RULES = {
    "private_key": r"PRIVATE KEY-----\s*([A-Za-z0-9+/][A-Za-z0-9+/=\s]{20,}[A-Za-z0-9+/=])",
    "aws_access_key": r"(A[KS]IA[A-Z0-9]{16})\b",
    "github_token": r"(gh[pousr]_[A-Za-z0-9]{30,})",
    "slack_token": r"(xox[abprs]-[A-Za-z0-9-]{10,})",
    "web_token": r"(?:^|[^\w-])(eyJ[\w-]{8,}\.[\w-]{8,}\.[\w-]{8,})",
    "url_password": r"://[^\s:/@]+:([^\s/@]{4,})@",
    "bearer_token": r"Bearer ([\w.~+/-]{12,}=*)",
    "assignment": (
        r"(?i:password|passwd|pwd|secret|token|key)"
        r"""["']?[ \t]*(?::=|=>|[:=])[ \t]*["']?([^\s"',;]{6,})"""
    ),
    "opaque_string": r"([\w+/-]{20,}=*)",
}

# Words common in placeholders and identifiers. Training adds the most frequent context words.
COMMON_WORDS = """
    access account admin api auth change client config default demo dummy env example fake get here
    insert key local name none null pass password placeholder private redacted replace sample secret
    server settings string test this todo token user value your
""".split()

_CONTEXT_CHARS = 48
_DICTIONARY_WORDS, _CUES = 2000, 96
_SHORTEST_WORD, _LONGEST_WORD = 3, 12
_EXAMPLES_PER_TASK = 2500

# Context tokens: the rule name, the path words, three words before a finding and two after it.
_WORDS_SQL_TEMPLATE = r"regexp_extract_all(lower(coalesce({}, '')), r'\p{{L}}+', 0)"
_CONTEXT_TOKENS_SQL = f"""array_distinct(concat(
    array(concat_ws(':', 'rule', rule)),
    transform({_WORDS_SQL_TEMPLATE.format("path")}, word -> 'path:' || word),
    transform(slice(reverse({_WORDS_SQL_TEMPLATE.format("before")}), 1, 3), word -> 'before:' || word),
    transform(slice({_WORDS_SQL_TEMPLATE.format("after")}, 1, 2), word -> 'after:' || word)))"""


@dataclass(frozen=True)
class SecretFilter:
    """A word dictionary and a fitted random forest. If `forest` is None, flags every finding."""

    dictionary: frozenset[str]
    forest: PipelineModel | None

    def classify(self, findings: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Add `probability` and `is_secret` (probability >= `threshold`) to each finding."""
        if self.forest is None:
            scored = findings.withColumn("probability", lit(1.0))
        else:
            probability = vector_to_array("probability")[1]
            scored = self.forest.transform(_extract_features(findings, self.dictionary))
            scored = scored.select(
                col("row").withField("probability", probability).alias("row")
            )
            scored = scored.select("row.*")
        return scored.withColumn("is_secret", col("probability") >= threshold)


def find_candidates(docs: DataFrame, path_column: str = "path") -> DataFrame:
    """Return all non-overlapping matches of `RULES` in the full text of each document.

    Each finding has `doc_id`, `path`, `rule`, zero-based character offsets `start` and `end`, the
    matched `value`, and the context `before` and `after` it. Null or empty texts produce no
    findings, paths may be null, and duplicate rows produce duplicate findings. Earlier rules take
    precedence when matches overlap. Other columns are ignored, and empty input gives empty output.
    """

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            if matches := list(_iter_rule_matches(batch["text"])):
                row_indices, *match_columns = zip(*matches)
                yield [
                    *batch.select(["doc_id", "path"]).take(list(row_indices)).columns,
                    *match_columns,
                ]

    texts = docs.filter("text IS NOT NULL").select(
        col("doc_id").cast("long"),
        col(path_column).cast("string").alias("path"),
        col("text").cast("binary"),
    )
    return map_sliced(
        texts,
        scan_batches,
        """doc_id long, path string, rule string, start int, end int,
        value string, before string, after string""",
    )


def train_secret_filter(
    findings: DataFrame,
    *,
    max_examples: int = 10_000,
    num_trees: int = 32,
    seed: int = 0,
) -> SecretFilter:
    """Fit a random forest to predict `is_secret` on up to `max_examples` hash-sampled findings.

    Unlabelled and duplicate findings are dropped. Training needs both classes, so if either is
    missing the returned filter has no forest and flags every finding.
    """
    input_columns = ["rule", "path", "value", "before", "after", "is_secret"]
    labelled = findings.select(input_columns).dropna(subset="is_secret").distinct()
    labelled = labelled.withColumn("draw", xxhash64(lit(seed), *input_columns))
    examples = stage(labelled.orderBy("draw").limit(max_examples))
    context_words = _get_most_frequent_words(
        examples,
        _WORDS_SQL_TEMPLATE.format("concat_ws(' ', before, after)"),
        _DICTIONARY_WORDS,
    )
    dictionary = frozenset([*COMMON_WORDS, *context_words])
    label_counts = dict(examples.groupBy("is_secret").count().collect())
    if len(label_counts) < 2:
        return SecretFilter(dictionary, None)

    vocabulary = _get_most_frequent_words(examples, _CONTEXT_TOKENS_SQL, _CUES)
    stages = [
        CountVectorizerModel.from_vocabulary(
            vocabulary, inputCol="cues", outputCol="context"
        ),
        VectorSizeHint(
            inputCol="shape", size=len(extract_value_features("", dictionary))
        ),
        VectorAssembler(inputCols=["shape", "context"], outputCol="features"),
        RandomForestClassifier(
            numTrees=num_trees, maxDepth=10, featureSubsetStrategy="onethird", seed=seed
        ),
    ]
    features_df = _extract_features(examples, dictionary).selectExpr(
        "*", "DOUBLE(row.is_secret) AS label"
    )
    # Bagging samples per partition, so partition and sort by content to keep training reproducible.
    train_df = stage(features_df).repartition(
        sum(label_counts.values()) // _EXAMPLES_PER_TASK + 1, "row.draw"
    )
    return SecretFilter(
        dictionary, Pipeline(stages=stages).fit(train_df.sortWithinPartitions("row"))
    )


def scan_secrets(
    docs: DataFrame, model: SecretFilter, path_column: str = "path"
) -> DataFrame:
    """Return all classified findings, omitting values and context to avoid leaking secrets."""
    return model.classify(find_candidates(docs, path_column)).drop(
        "value", "before", "after"
    )


def extract_value_features(value: str, dictionary: frozenset[str]) -> list[float]:
    """Compute length, entropy, dictionary coverage and character transition frequencies."""
    length = max(len(value), 1)
    bigram_count = max(len(value) - 1, 1)
    char_classes = [1 * c.islower() + 2 * c.isupper() + 3 * c.isdigit() for c in value]
    transitions = Counter(pairwise(char_classes))
    code_point_deltas = Counter(ord(b) - ord(a) for a, b in pairwise(value))
    return [
        len(value),
        -sum(
            count / length * log2(count / length) for count in Counter(value).values()
        ),
        _count_dictionary_chars(value.lower(), dictionary) / length,
        code_point_deltas[0] / bigram_count,
        code_point_deltas[1] / bigram_count,
        *(transitions[pair] / bigram_count for pair in product(range(4), repeat=2)),
    ]


def _count_dictionary_chars(text: str, dictionary: frozenset[str]) -> int:
    """Count the characters in `text` covered by at least one dictionary word."""
    words_by_prefix = _index_by_prefix(dictionary)
    covered = bytearray(len(text))
    for start in range(len(text)):
        for word in words_by_prefix.get(text[start : start + _SHORTEST_WORD], ()):
            if text.startswith(word, start):
                covered[start : start + len(word)] = b"\1" * len(word)
    return covered.count(1)


@lru_cache(maxsize=1)
def _index_by_prefix(dictionary: frozenset[str]) -> dict[str, list[str]]:
    words_by_prefix = {}
    for word in dictionary:
        if _SHORTEST_WORD <= len(word) <= _LONGEST_WORD:
            words_by_prefix.setdefault(word[:_SHORTEST_WORD], []).append(word)
    return words_by_prefix


def _iter_rule_matches(texts: pa.Array) -> Iterator[tuple]:
    """Yield rule matches, prefiltering the texts with Arrow's linear-time regex engine."""
    masks_by_row = {}
    for rule, pattern in RULES.items():
        row_indices = pc.indices_nonzero(pc.match_substring_regex(texts, pattern))
        for row_index, text in zip(
            row_indices.to_pylist(), to_python_strings(texts.take(row_indices))
        ):
            matched_mask = masks_by_row.setdefault(row_index, bytearray(len(text)))
            for match in re.finditer(pattern, text, re.ASCII):
                start, end = match.span(1)
                is_prose = rule == "opaque_string" and not any(
                    map(str.isdigit, match[1])
                )
                if not is_prose and not any(matched_mask[start:end]):
                    matched_mask[start:end] = b"\1" * (end - start)
                    before = text[max(start - _CONTEXT_CHARS, 0) : start]
                    yield row_index, rule, start, end, match[1], before, text[
                        end : end + _CONTEXT_CHARS
                    ]


def _extract_features(findings: DataFrame, dictionary: frozenset[str]) -> DataFrame:
    value_features = apply_sliced(
        lambda values: [
            extract_value_features(value, dictionary)
            for value in to_python_strings(values)
        ],
        "value",
        "array<double>",
    )
    return findings.select(
        struct("*").alias("row"),
        array_to_vector(value_features).alias("shape"),
        expr(_CONTEXT_TOKENS_SQL).alias("cues"),
    )


def _get_most_frequent_words(df: DataFrame, words_sql: str, limit: int) -> list[str]:
    word_counts = df.selectExpr(f"explode({words_sql}) AS word").groupBy("word").count()
    return [
        row["word"] for row in word_counts.orderBy(desc("count"), "word").take(limit)
    ]
