"""Tests for language identification against a naive Bayes reference on unhashed n-grams."""

import math
import re
from collections import Counter

import pytest

from layerwise.llm import queries
from layerwise.llm.language import (
    NgramConfig,
    identify_language,
    filter_by_language,
    train_language_model,
)
from layerwise.queries.tables import read_table
from tests.helpers import physical_plan, collect_sorted_rows
from tests.llm.corpora import make_corpus, random_text

LANG_COLUMN_DDL = ", lang string"
TRAINING_ROWS = [
    (1, "Abab, ba 12 ab!", "x"),
    (2, "ab ça", "x"),
    (2, "ab ça", "x"),
    (3, " BAÇ cab", "y"),
]


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [(4, None, "z"), (None, "zzz", None)]
    return train_language_model(
        make_corpus(spark, TRAINING_ROWS + invalid_rows, LANG_COLUMN_DDL)
    )


def reference_posterior(text):
    def extract_ngrams(text):
        padded = " " + " ".join(re.findall(r"[^\W\d_]+", text.lower())) + " "
        return [
            padded[i : i + n] for n in range(1, 5) for i in range(len(padded) - n + 1)
        ]

    joint_scores = {}
    for language in "xy":
        texts = [text for _, text, label in TRAINING_ROWS if label == language]
        counts = Counter(ngram for text in texts for ngram in extract_ngrams(text))
        total = counts.total() + 0.1 * 2 ** NgramConfig().bits
        log_likelihood = sum(
            math.log((counts[ngram] + 0.1) / total) for ngram in extract_ngrams(text)
        )
        joint_scores[language] = len(texts) * math.exp(log_likelihood / 4)
    best_language = max(joint_scores, key=joint_scores.get)
    return best_language, pytest.approx(
        joint_scores[best_language] / sum(joint_scores.values()), rel=1e-4
    )


def test_scores_match_reference_naive_bayes(spark, model, capsys):
    texts = ["a", "c", "Ça", "bac", "ab... cab", "梦", "-b-a-ç-"]
    predictions_df = identify_language(make_corpus(spark, enumerate(texts)), model)
    assert collect_sorted_rows(predictions_df, "doc_id", "lang_pred", "score") == [
        (doc_id, *reference_posterior(text)) for doc_id, text in enumerate(texts)
    ]
    assert physical_plan(predictions_df, capsys).count(") ArrowEvalPython") == 1


def test_texts_without_letters_are_undetermined_and_filtered_out(spark, model):
    invalid_rows = [(1, None), (2, ""), (3, "12 ?! ́ 😀")]
    valid_rows = [
        (None, "abab"),
        (4, "abab"),
        (4, "abab"),
        (5, "abab " * 100 + "baç cab " * 200_000),
    ]
    docs_df = make_corpus(spark, invalid_rows + valid_rows)
    predictions = collect_sorted_rows(
        identify_language(docs_df, model), "lang_pred", "score"
    )
    assert predictions[:3] == [("und", 0.0)] * 3 and predictions[-1] == ("y", 1.0)
    assert collect_sorted_rows(
        filter_by_language(docs_df, model)
    ) == collect_sorted_rows(make_corpus(spark, valid_rows))
    assert collect_sorted_rows(filter_by_language(docs_df, model, ["y"]), "doc_id") == [
        (5,)
    ]


def test_tie_predicts_first_language_and_is_filtered_as_low_confidence(spark):
    docs_df = make_corpus(
        spark,
        [(n, random_text(0, 9), lang) for n, lang in enumerate("cab")],
        LANG_COLUMN_DDL,
    )
    model = train_language_model(docs_df)
    assert set(
        collect_sorted_rows(identify_language(docs_df, model), "lang_pred", "score")
    ) == {("a", 1 / 3)}
    assert filter_by_language(docs_df, model).count() == 0
    with pytest.raises(ValueError, match="more than 2"):
        train_language_model(docs_df, max_languages=2)


def test_empty_model_predicts_undetermined_and_keeps_texts_with_letters(spark):
    empty_df = make_corpus(spark, [], LANG_COLUMN_DDL)
    docs_df = make_corpus(spark, [(1, "a"), (2, "?")])
    model = train_language_model(empty_df)
    assert identify_language(empty_df, model).collect() == []
    assert (
        collect_sorted_rows(identify_language(docs_df, model), "lang_pred")
        == [("und",)] * 2
    )
    assert collect_sorted_rows(filter_by_language(docs_df, model), "doc_id") == [(1,)]


def test_accuracy_on_held_out_documents(spark, sample_dir):
    held_out_df = queries.language_id(spark, sample_dir).filter("held_out")
    labelled_df = held_out_df.join(read_table(spark, sample_dir, "documents"), "doc_id")
    count, accuracy = labelled_df.selectExpr(
        "count(*)", "avg(INT(lang = lang_pred))"
    ).first()
    assert count > 40 and accuracy >= 0.95
