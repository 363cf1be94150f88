"""End-to-end tests for the corpus pipeline."""

import corpus_pipeline
from layerwise.llm.runtime import stage
from layerwise.sources.layers import create_small_dataframe
from tests.helpers import collect_sorted_rows
from tests.llm.corpora import make_corpus, random_text, replace_words

BENCHMARK_TEXT = random_text(100, 30)
CLEAN_DOCS = [(n, random_text(n, 120), "x") for n in range(1, 9)]
CLEAN_DOCS += [
    (None, random_text(9, 120), None),
    (8, random_text(10, 60_000), "x"),
    (9, "Too short", "y"),
]
DROPPED_DOCS_BY_STAGE = {
    "language_id": [(20, None, "x"), (21, "", None), (22, "12 - 34", "x")],
    "exact_dedup": [CLEAN_DOCS[0], (23, CLEAN_DOCS[1][1].replace(" ", " \n"), "x")],
    "near_dedup": [
        (24, replace_words(CLEAN_DOCS[2][1], 60), "x"),
        (None, replace_words(CLEAN_DOCS[2][1], 9), "x"),
    ],
    "decontamination": [(25, f"{random_text(25, 99)} {BENCHMARK_TEXT}", "x")],
}


def write_data_folder(spark, data_dir, rows):
    make_corpus(spark, rows, ", lang string").write.parquet(
        f"{data_dir}/documents.parquet"
    )
    benchmark_df = create_small_dataframe(
        spark, [(0, BENCHMARK_TEXT)], "item_id long, text string"
    )
    benchmark_df.write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def test_each_stage_drops_only_expected_documents(spark, tmp_path):
    rows = [
        *CLEAN_DOCS,
        *(
            row
            for dropped_rows in DROPPED_DOCS_BY_STAGE.values()
            for row in dropped_rows
        ),
    ]
    data_dir = write_data_folder(spark, tmp_path, rows)
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    *filter_stages, (_, tokenize) = corpus_pipeline.STAGES
    for stage_name, apply_filter in filter_stages:
        docs_df = stage(apply_filter(spark, docs_df, data_dir))
        for row in DROPPED_DOCS_BY_STAGE[stage_name]:
            rows.remove(row)
        assert collect_sorted_rows(docs_df) == collect_sorted_rows(
            make_corpus(spark, rows, ", lang string")
        )
    tokens_df = tokenize(spark, docs_df, data_dir)
    assert collect_sorted_rows(
        tokens_df.filter("round_trip"), "doc_id"
    ) == collect_sorted_rows(docs_df, "doc_id")


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_data_folder(spark, tmp_path, [])).collect()
        == []
    )
