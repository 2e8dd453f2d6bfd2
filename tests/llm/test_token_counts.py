"""Tests for token counts against a character-level reference allocation based on the tokenizer's offsets."""

import re
from collections import Counter
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from tallylake.llm.token_counts import (
    ALLOCATION_RULES,
    count_by_field,
    count_by_paragraph,
    count_by_span,
)
from tests.compare import assert_rows_equal
from tests.llm.samples import documents, build_edge_case_corpus


def allocate_tokens_to_spans(
    offsets: list[tuple[int, int]], spans: list[tuple[int, int]], rule: str
) -> list[tuple[int, int]]:
    char_to_span = [
        index for index, (start, end) in enumerate(spans) for _ in range(start, end)
    ]
    token_counts = Counter()
    crossing_counts = Counter()
    for start, end in offsets:
        span_ids = char_to_span[start:end]
        token_counts[
            {
                "first": span_ids[0],
                "last": span_ids[-1],
                "majority": max(span_ids, key=span_ids.count),
            }[rule]
        ] += 1
        if span_ids[0] != span_ids[-1]:
            crossing_counts.update(set(span_ids))
    return [
        (token_counts[index], crossing_counts[index]) for index in range(len(spans))
    ]


def test_paragraph_counts_match_reference_for_edge_case_documents(
    spark, tokenizer, whole_text_encoding
):
    rows = [
        *build_edge_case_corpus().items(),
        (5, "\nline\n\xa0\xa0indented\n"),
        (5, "\nline\n\xa0\xa0indented\n"),
    ]
    expected = []
    for doc_id, text in rows:
        spans = [
            match.span() for match in re.finditer(r"[^\n]+\n*|\n+", text or "")
        ] or [(0, 0)]
        counts = allocate_tokens_to_spans(
            whole_text_encoding(text).offsets, spans, "majority"
        )
        expected += [
            (doc_id, index, *span, *counts[index]) for index, span in enumerate(spans)
        ]
    assert any(row[-1] for row in expected)
    assert_rows_equal(count_by_paragraph(documents(spark, rows), tokenizer), expected)


@pytest.mark.parametrize("rule", ALLOCATION_RULES)
def test_allocation_rule_matches_reference_at_every_boundary(
    spark, tokenizer, whole_text_encoding, rule
):
    text = "International understanding 日本語 🛒 requires conversation"
    spans_by_position = {
        pos: [(0, pos), (pos, pos), (pos, pos + 2), (pos + 2, len(text))]
        for pos in range(len(text) - 1)
    }
    boundary_exprs = pairwise(["0", "doc_id", "doc_id", "doc_id + 2", "999"])
    spans_col = F.array(
        *(
            F.expr(f"named_struct('start', {start}, 'end', {end})")
            for start, end in boundary_exprs
        )
    )
    offsets = whole_text_encoding(text).offsets
    expected = [
        (pos, index, *spans[index], *counts)
        for pos, spans in spans_by_position.items()
        for index, counts in enumerate(allocate_tokens_to_spans(offsets, spans, rule))
    ]
    assert_rows_equal(
        count_by_span(
            documents(spark, dict.fromkeys(spans_by_position, text)),
            tokenizer,
            spans_col,
            rule,
        ),
        expected,
    )


def test_handles_gaps_overlaps_and_null_spans(spark, tokenizer):
    rows = [
        (1, "one two three four", [(7, 99), (3, 13)]),
        (2, "one two", None),
        (3, "one", [None]),
    ]
    rows.append((4, None, [(2, 1)]))
    docs_df = spark.createDataFrame(
        rows, "doc_id int, text string, parts array<struct<start: int, end: int>>"
    )
    expected = [
        *[(1, -1, 0, 3, 1, 0), (1, 1, 3, 7, 1, 0), (1, 0, 7, 18, 2, 0)],
        *[
            (2, -1, 0, 7, 2, 0),
            (3, 0, 0, 0, 0, 0),
            (3, -1, 0, 3, 1, 0),
            (4, 0, 0, 0, 0, 0),
        ],
    ]
    assert_rows_equal(count_by_span(docs_df, tokenizer, F.col("parts")), expected)


def test_field_counts_use_the_concatenated_text(spark, tokenizer):
    docs_df = spark.sql(
        "SELECT 1 AS doc_id, 'Hello world' AS title, 'and more words' AS text, string(NULL) AS spans"
    )
    counts_df = count_by_field(
        docs_df, tokenizer, ["title", "text", "spans"], separator=" "
    )
    expected = [
        ("title", 2, 0),
        (None, 0, 1),
        ("text", 3, 1),
        (None, 1, 0),
        ("spans", 0, 0),
    ]
    assert_rows_equal(counts_df.select("field", "n_tokens", "n_crossing"), expected)


def test_handles_empty_input_and_rejects_unknown_rule(spark, tokenizer):
    assert_rows_equal(count_by_paragraph(documents(spark, {}), tokenizer), [])
    with pytest.raises(ValueError, match="majority"):
        count_by_paragraph(documents(spark, {}), tokenizer, "nearest")
