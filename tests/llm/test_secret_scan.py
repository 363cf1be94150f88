"""Scanning for credentials. Every credential in here is made up for the tests."""

import random
import string

import pytest

from layerwise.llm.secret_scan import (
    extract_value_features,
    find_candidates,
    scan_secrets,
    train_secret_filter,
)
from tests.helpers import collect_sorted_rows
from tests.llm.corpora import make_corpus, random_text

PATH_COLUMN_DDL = ", path string"


def make_labelled_files(doc_ids):
    """Yield secrets for odd IDs and, for even IDs, negatives differing only in value, path or keyword."""
    for doc_id in doc_ids:
        rng = random.Random(doc_id)
        value = "7" + "".join(rng.choices(string.ascii_letters + string.digits, k=31))
        keyword = rng.choice(["token =", "password:", "credential"])
        path = f"src/app{doc_id}.py"
        if doc_id % 6 == 0:
            value = (
                "_".join(
                    rng.sample(["your", "example", "secret", "replace", "here"], 4)
                )
                + "1"
            )
        elif doc_id % 6 == 2:
            path = f"tests/fixtures/case{doc_id}.py"
        elif doc_id % 6 == 4:
            keyword = rng.choice(["commit", "checksum"])
        yield doc_id, f"{random_text(doc_id, 5)} {keyword} {value} {random_text(doc_id + 9999, 5)}", path


@pytest.fixture(scope="module")
def findings(spark):
    candidates_df = find_candidates(
        make_corpus(spark, make_labelled_files(range(600)), PATH_COLUMN_DDL)
    )
    return candidates_df.selectExpr("*", "doc_id % 2 = 1 AS is_secret")


@pytest.fixture(scope="module")
def model(findings):
    return train_secret_filter(findings, max_examples=500)


def test_each_secret_format_matches_once_at_correct_offsets(spark):
    secrets = [
        (
            "private_key",
            "-----BEGIN RSA PRIVATE KEY-----\n",
            "Ab1/" * 16 + "\nAb==",
            "\n-----END",
        ),
        ("aws_access_key", "key=", "AKIA" + "Z1" * 8, ""),
        ("github_token", "", "ghp_" + "a1B" * 12, ""),
        ("slack_token", "", "xoxb-1-" + "a1" * 8, ""),
        ("web_token", "Bearer ", "eyJabcdefgh.abcdefghi1.abcdefghi2", ""),
        ("url_password", "db://me:", "hunter22", "@host"),
        ("bearer_token", "Bearer ", "abc.DEF.123456", ""),
        ("assignment", '"DB_Password": "', "pä$$w0rd", '",'),
        ("assignment", "passwd   =\t", "aligned", ""),
        ("assignment", 'apiKey := "', "declared", '"'),
        ("assignment", "'secret' => '", "mapped", "',"),
        ("opaque_string", "", "0a" * 20, ""),
    ]
    text = " 😀 ".join(
        ["an_ordinary_but_very_long_word", *("".join(s[1:]) for s in secrets)]
    )
    candidates_df = find_candidates(
        make_corpus(spark, [(1, text, "a")], PATH_COLUMN_DDL)
    )
    assert collect_sorted_rows(candidates_df, "start", "end", "rule", "value") == [
        (text.index(value), text.index(value) + len(value), rule, value)
        for rule, _, value, _ in secrets
    ]


def test_long_run_of_partial_matches_is_not_rescanned(spark):
    token = "eyJabcdefgh.abcdefghi1.abcdefghi2"
    candidates_df = find_candidates(
        make_corpus(
            spark, [(1, f"{token} {'eyJ-' * 250_000} {token}", "a")], PATH_COLUMN_DDL
        )
    )
    assert (
        collect_sorted_rows(candidates_df, "rule", "value")
        == [("web_token", token)] * 2
    )


def test_extracts_character_and_word_features():
    vocabulary = frozenset(["key", "keyword", "words", "my"])
    length, entropy, coverage, repeats, runs, *transitions = extract_value_features(
        "Key1", vocabulary
    )
    assert (length, entropy, coverage, repeats, runs) == (4, 2, 0.75, 0, 0)
    assert sorted(transitions) == [0] * 13 + [1 / 3] * 3
    assert extract_value_features("myKeywords", vocabulary)[2] == 0.8
    assert set(extract_value_features("", frozenset())) == {0}


def test_accuracy_on_held_out_findings(spark, model):
    report_df = scan_secrets(
        make_corpus(spark, make_labelled_files(range(600, 900)), PATH_COLUMN_DDL), model
    )
    predictions = collect_sorted_rows(report_df, "doc_id", "is_secret")
    assert len(predictions) == 300 and "value" not in report_df.columns
    assert sum(is_secret == doc_id % 2 for doc_id, is_secret in predictions) >= 294


def test_training_is_invariant_to_partitioning_and_duplicates(findings, model):
    retrained_model = train_secret_filter(
        findings.union(findings).repartition(5), max_examples=500
    )
    assert collect_sorted_rows(
        retrained_model.classify(findings)
    ) == collect_sorted_rows(model.classify(findings))


def test_edge_case_rows_are_fully_scanned(spark, model):
    [(_, text, _)] = make_labelled_files([1001])
    padding = "a" * 1_000_000 + " "
    rows = [
        (1, None, "a"),
        (2, "", None),
        (None, text, None),
        *[(3, padding + text, "src")] * 2,
    ]
    actual = collect_sorted_rows(
        scan_secrets(make_corpus(spark, rows, PATH_COLUMN_DDL), model),
        "doc_id",
        "start",
    )
    start = text.index(" 7") + 1
    assert actual == [(None, start), *[(3, len(padding) + start)] * 2]
    assert scan_secrets(make_corpus(spark, [], PATH_COLUMN_DDL), model).count() == 0


@pytest.mark.parametrize("labelled", ["false", "is_secret"])
def test_flags_all_findings_when_training_data_lacks_a_class(findings, labelled):
    predictions_df = train_secret_filter(findings.filter(labelled)).classify(findings)
    assert set(collect_sorted_rows(predictions_df, "probability", "is_secret")) == {
        (1.0, True)
    }
