"""Tests that run the operators with production settings on the sample corpus."""

import hashlib
import html
import re
from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F

from tallylake.llm import queries
from tallylake.sources.tables import table_path
from tallylake.sql_specs import read_query_sql
from tests.compare import assert_rows_equal
from tests.llm.test_minhash import cluster_by_brute_force


def sql(data_dir: str, statement: str):
    connection = duckdb.connect()
    for name in ("documents", "pages", "labels"):
        connection.execute(f"CREATE VIEW {name} AS FROM '{table_path(data_dir, name)}'")
    return connection.execute(statement)


@pytest.fixture(scope="module")
def texts(small_data) -> dict[int, str]:
    return dict(
        sql(small_data, "SELECT doc_id, coalesce(text, '') FROM documents").fetchall()
    )


@pytest.mark.parametrize("query", [queries.exact_duplicates, queries.archived_pages])
def test_query_matches_reference_sql(spark, small_data, query):
    result_df = query(spark, small_data)
    expected = sql(small_data, read_query_sql(query))
    assert result_df.columns == [column[0] for column in expected.description]
    assert_rows_equal(result_df, expected.fetchall())


def test_near_duplicates_match_brute_force(spark, small_data, texts):
    assert_rows_equal(
        queries.near_duplicates(spark, small_data), cluster_by_brute_force(texts, 2)
    )


def test_token_counts_agree_across_queries_and_packing_overhead_is_low(
    spark, small_data, texts, whole_text_encoding
):
    counts = {doc_id: len(whole_text_encoding(text)) for doc_id, text in texts.items()}
    encoded_df = queries.bpe_round_trip(spark, small_data).drop("ids_sha256")
    assert_rows_equal(
        encoded_df,
        [
            (n, counts[n], hashlib.sha256(text.encode()).hexdigest())
            for n, text in texts.items()
        ],
    )
    paragraphs_df = queries.paragraph_token_counts(spark, small_data)
    assert_rows_equal(
        paragraphs_df.groupBy("doc_id").agg(F.sum("n_tokens")), counts.items()
    )
    pieces_df = queries.packed_pieces(spark, small_data)
    assert_rows_equal(
        pieces_df.groupBy("doc_id").agg(F.sum("length") - 1), counts.items()
    )
    assert 1024 * pieces_df.select("sequence_id").distinct().count() < 1.05 * sum(
        counts.values()
    )


def test_predicts_quality_of_held_out_documents_for_both_classes(spark, sample_data):
    labels = dict(sql(sample_data, "SELECT doc_id, quality FROM labels").fetchall())
    held_out = queries.quality_scores(spark, sample_data).filter("held_out").collect()
    confusion_matrix = Counter(
        (labels[row.doc_id], row.predicted) for row in held_out if row.doc_id in labels
    )
    assert (
        confusion_matrix[1, 1] > 20 * confusion_matrix[1, 0]
        and confusion_matrix[0, 0] > 5 * confusion_matrix[0, 1]
    )


def test_detects_licenses_in_exactly_the_documents_with_a_notice(
    spark, small_data, texts
):
    result_df = queries.document_licenses(spark, small_data).select(
        "doc_id", F.size("licenses") > 0
    )
    assert_rows_equal(
        result_df,
        [
            (n, bool(re.search("Licens|rights reserved", text)))
            for n, text in texts.items()
        ],
    )


def test_extracts_full_article_text_from_each_page(spark, small_data):
    def extract_article(page_html: str) -> str:
        blocks = re.split(
            "</?(?:p|h1)>",
            re.search("<article>(.*)</article>", page_html, re.DOTALL)[1],
        )
        words = (
            html.unescape(re.sub("<[^>]*>", " ", block)).split() for block in blocks
        )
        return "\n\n".join(map(" ".join, filter(None, words)))

    pages = sql(small_data, "SELECT page_id, url, html FROM pages").fetchall()
    expected = [
        (page_id, url, extract_article(page_html), len(extract_article(page_html)))
        for page_id, url, page_html in pages
    ]
    assert_rows_equal(queries.page_texts(spark, small_data), expected)
