"""Tests for the corpus pipeline on synthetic documents seeded with low-quality text and duplicates."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tallylake.sources.tables import table_path
from tallylake.workspace import write_temp_table
from tests.compare import assert_rows_equal, collect_rows
from tests.llm.samples import (
    documents,
    apply_random_edits,
    build_edge_case_corpus,
    generate_prose,
)
from tests.tables import create_df

CLEAN = range(100, 160)
JUNK = range(200, 230)
EXACT_COPIES = range(10, 15)
NEAR_COPIES = range(300, 305)


@pytest.fixture(scope="module")
def texts() -> dict[int, str]:
    rng = random.Random(1)
    texts = {n: generate_prose(rng, 400) for n in CLEAN} | {
        n: generate_prose(rng, 200).upper().replace(" ", "!! ") for n in JUNK
    }
    return (
        texts
        | {n: texts[n + 100] for n in EXACT_COPIES}
        | {n: apply_random_edits(rng, texts[120], 2) for n in NEAR_COPIES}
    )


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory, texts) -> str:
    data_dir = tmp_path_factory.mktemp("corpus")
    documents(spark, texts).write.parquet(table_path(data_dir, "documents"))
    labels = [(n, int(n in CLEAN)) for n in [*CLEAN[::2], *JUNK[::2]]]
    create_df(spark, labels, "doc_id bigint, quality int").write.parquet(
        table_path(data_dir, "labels")
    )
    return str(data_dir)


def test_packs_each_clean_text_once_despite_executor_loss(
    spark, corpus, texts, whole_text_encoding, losses
):
    lengths_df = (
        corpus_pipeline.run(spark, corpus)
        .groupBy("doc_id")
        .agg(F.sum("length"), F.sum(F.length("ids")))
    )
    token_counts = {n: len(whole_text_encoding(texts[n])) + 1 for n in CLEAN}
    assert_rows_equal(
        lengths_df, [(n, count, 4 * count) for n, count in token_counts.items()]
    )
    assert any(losses)


def test_stages_preserve_schema_and_values_of_edge_case_rows(spark, corpus):
    rows = [
        (doc_id, text and text[:8000])
        for doc_id, text in build_edge_case_corpus().items()
    ]
    duplicate_text = generate_prose(random.Random(2), 200)
    docs_df = documents(
        spark, [*rows, (5, duplicate_text), (5, duplicate_text)]
    ).withColumn("lang", F.lit(None).cast("string"))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        output_df = write_temp_table(stage(spark, docs_df, corpus), name)
        assert output_df.dtypes == docs_df.dtypes and set(
            collect_rows(output_df)
        ) <= set(collect_rows(docs_df))
        docs_df = output_df
    first_pieces_df = corpus_pipeline.pack_sequences(spark, docs_df, corpus).filter(
        "piece = 0"
    )
    assert_rows_equal(
        first_pieces_df.select("doc_id"), collect_rows(docs_df.select("doc_id"))
    )
    assert docs_df.filter("doc_id = 5").count() == 1


def test_exact_deduplication_keeps_one_row_per_text_despite_duplicate_rows(
    spark, corpus
):
    docs_df = documents(
        spark,
        [
            (1, "a"),
            (2, "a"),
            (2, "a"),
            (3, "b"),
            (3, "b"),
            (4, "b"),
            (5, None),
            (5, None),
        ],
    )
    deduplicated_df = corpus_pipeline.drop_exact_copies(spark, docs_df, corpus)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert_rows_equal(
        deduplicated_df.select("doc_id", "text"), [(2, "a"), (4, "b"), (5, None)]
    )


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES).values())
def test_empty_input_returns_no_rows(spark, corpus, stage):
    assert_rows_equal(stage(spark, documents(spark, {}).limit(0), corpus), [])
