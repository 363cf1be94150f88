"""Language identification using multinomial naive Bayes over hashed character n-grams."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from layerwise.llm.runtime import apply_sliced, map_sliced, to_python_strings
from layerwise.llm.words import fold

UNDETERMINED = "und"

_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class NgramConfig:
    """Feature settings: n-grams of 1 to `longest` characters, hashed into 2**`bits` buckets."""

    longest: int = 4
    bits: int = 18

    def of(self, texts: Sequence[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield a sparse text-by-bucket matrix per n-gram length, as (buckets, row offsets).

        Case is ignored, and each run of non-letters collapses to one space. N-grams that cross
        into the next text go to a trailing sentinel bucket with zero weight.
        """
        code_points, bounds = fold(texts, "LM")
        keep_mask = code_points != 0
        keep_mask[1:] |= code_points[:-1] != 0
        keep_mask[bounds[:-1]] = True
        positions = np.flatnonzero(keep_mask)
        bounds = np.searchsorted(positions, bounds)
        code_points = np.append(
            code_points.take(positions), np.zeros(self.longest, np.uint32)
        )
        hashes = np.ones(len(positions), np.uint32)
        for length in range(1, self.longest + 1):
            hashes *= _HASH_MULTIPLIER
            hashes ^= code_points[length - 1 :][: len(positions)]
            buckets = ((hashes * _HASH_MULTIPLIER) >> (32 - self.bits)).astype(np.intp)
            for end_offset in range(1, length):
                buckets[np.maximum(bounds[1:] - end_offset, bounds[:-1])] = 2**self.bits
            yield buckets, bounds[:-1]


@dataclass(frozen=True)
class LanguageModel:
    """Naive Bayes model with a log prior and per-bucket log probabilities for each language."""

    ngrams: NgramConfig
    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray

    def predict(self, texts: Sequence[str]) -> list[tuple[str, float]]:
        """Return the most likely language and its posterior probability for each text."""
        if not self.languages:
            return [(UNDETERMINED, 0.0)] * len(texts)
        log_likelihoods = np.zeros((len(self.languages), len(texts)))
        for buckets, row_offsets in self.ngrams.of(texts):
            for total, weights in zip(log_likelihoods, self.log_probabilities):
                total += np.add.reduceat(
                    weights.take(buckets, mode="wrap"), row_offsets
                )
        # Each character is counted once per n-gram length, so rescale to avoid overconfidence.
        log_joint = self.log_priors[:, None] + log_likelihoods / self.ngrams.longest
        scores = 1 / np.exp(log_joint - log_joint.max(axis=0)).sum(axis=0)
        return [
            (
                (self.languages[best], score)
                if any(map(str.isalpha, text))
                else (UNDETERMINED, 0.0)
            )
            for text, best, score in zip(
                texts, log_joint.argmax(axis=0), scores.tolist()
            )
        ]


def train_language_model(
    docs: DataFrame,
    ngrams: NgramConfig = NgramConfig(),
    *,
    smoothing: float = 0.1,
    max_languages: int = 256,
) -> LanguageModel:
    """Train a model on the n-gram counts of each full `text`, grouped by `lang`.

    Rows with a null in either column are skipped, and duplicate rows count every time. If no rows
    remain, the model has no languages. The model uses 4 bytes per language and bucket regardless
    of corpus size. Raises `ValueError` if there are more than `max_languages` labels.
    """
    labelled = docs.select(col("lang").cast("string"), "text").dropna(subset="lang")
    labels = sorted(
        lang for (lang,) in labelled.select("lang").distinct().take(max_languages + 1)
    )
    if len(labels) > max_languages:
        raise ValueError(f"The corpus has more than {max_languages} language labels.")
    # The last column (the sentinel bucket) is reused for document counts.
    shape = len(labels), 2**ngrams.bits + 1

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        partial_counts = np.zeros(shape, np.int64)
        doc_counts = np.zeros(len(labels), np.int64)
        for batch in batches:
            for label in batch["lang"].unique():
                texts = to_python_strings(
                    batch["text"].filter(pc.equal(batch["lang"], label))
                )
                doc_counts[label_index := labels.index(label.as_py())] += len(texts)
                for buckets, _ in ngrams.of(texts):
                    np.add.at(partial_counts[label_index], buckets, 1)
        partial_counts[:, -1] = doc_counts
        yield [cells := np.flatnonzero(partial_counts), partial_counts.flat[cells]]

    cell_counts = map_sliced(
        labelled.dropna(), count_partition, "cell long, count long"
    )
    totals = cell_counts.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    counts = np.zeros(shape)
    counts.flat[totals["cell"].to_numpy()] = totals["count"].to_numpy()
    has_docs = counts[:, -1] > 0
    doc_counts = counts[has_docs, -1]
    counts = counts[has_docs, :-1] + smoothing
    log_probabilities = np.log(
        counts / counts.sum(axis=1, keepdims=True), dtype=np.float32
    )
    return LanguageModel(
        ngrams,
        list(compress(labels, has_docs)),
        np.log(doc_counts / doc_counts.sum()),
        np.pad(log_probabilities, ((0, 0), (0, 1))),
    )


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred` and a confidence `score` from 0 to 1, based only on the full `text`.

    Texts that are null or have no letters get `und` with score 0, as do all texts if the model has
    no languages. Ties are broken by language name. All rows, including duplicates, and all other
    columns are preserved; existing `lang_pred` and `score` columns are overwritten. Empty input
    returns no rows.
    """
    prediction = _build_prediction_column(docs, model)
    return docs.withColumns(
        {"lang_pred": prediction["language"], "score": prediction["score"]}
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: Sequence[str] | None = None,
    *,
    min_score: float = 0.5,
) -> DataFrame:
    """Keep rows predicted to be in one of `languages` (default: all of the model's languages).

    Texts that are null or have no letters are always dropped. If the model has no languages, all
    other rows are kept.
    """
    if not model.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    prediction = _build_prediction_column(docs, model)
    is_allowed = prediction["language"].isin(
        *(model.languages if languages is None else languages)
    )
    return docs.filter(
        is_allowed & (prediction["score"] >= min_score) & (prediction["score"] > 0)
    )


def _build_prediction_column(docs: DataFrame, model: LanguageModel) -> Column:
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    return apply_sliced(
        lambda texts: broadcast_model.value.predict(to_python_strings(texts)),
        "text",
        "struct<language: string, score: double>",
    )
