"""Test exact duplicate detection against a reference implementation that groups by text."""

import hashlib
from collections import defaultdict
from itertools import product

from pyspark.sql import functions as F

from tallylake.llm import block_naming
from tallylake.llm.block_naming import find_exact_duplicates
from tests.compare import assert_rows_equal
from tests.llm.samples import documents, build_edge_case_corpus


def group_exact_duplicates(texts: dict[int, str | None]) -> list[tuple]:
    groups = defaultdict(list)
    for doc_id, text in texts.items():
        groups[(text or "").encode()].append(doc_id)
    return [
        (
            doc_id,
            max(ids),
            len(ids),
            doc_id == max(ids),
            hashlib.sha256(text).hexdigest(),
        )
        for text, ids in groups.items()
        for doc_id in ids
    ]


def test_handles_edge_cases_and_duplicate_rows_without_python_udfs(
    spark, written_plans
):
    texts = build_edge_case_corpus()
    longest_text = max(filter(None, texts.values()), key=len)
    texts |= {
        2: longest_text,
        3: longest_text[:-1],
        4: longest_text[:-1] + "#",
        5: "repeated",
    }
    assert_rows_equal(
        find_exact_duplicates(
            documents(spark, [*texts.items(), (5, "repeated")]), 2**19
        ),
        group_exact_duplicates(texts),
    )
    assert written_plans and not any(
        "Python" in plan or "InArrow" in plan for plan in written_plans
    )


def test_value_ids_stay_distinct_under_hash_collisions(spark, monkeypatch):
    """Cover all block orders and odd block counts with every short text over two letters; é spans block boundaries."""
    monkeypatch.setattr(block_naming, "BUCKET_BITS", 1)
    short_texts = [
        "".join(letters) for size in range(6) for letters in product("aé", repeat=size)
    ]
    texts = dict(enumerate(short_texts + short_texts[::3]))
    assert_rows_equal(
        find_exact_duplicates(documents(spark, texts), block_bytes=3),
        group_exact_duplicates(texts),
    )


def test_skewed_duplicate_group_is_spread_across_partitions(spark, hot_keys):
    texts = {
        doc_id: f"text {doc_id}" if doc_id % 3 else "the very same text"
        for doc_id in range(3000)
    }
    assert_rows_equal(
        find_exact_duplicates(documents(spark, texts), block_bytes=10),
        group_exact_duplicates(texts),
    )

    identical_blocks_df = spark.range(3000).select(
        F.col("id").alias("doc_id"),
        *map(F.expr, ["0 position", "1 width", "'x' value"]),
    )
    partition_counts = (
        block_naming._assign_value_ids(identical_blocks_df, 3000)
        .groupBy("name", F.spark_partition_id())
        .count()
        .collect()
    )
    assert (
        len({row.name for row in partition_counts}) == 1
        and max(row["count"] for row in partition_counts) < 1000
    )


def test_empty_input_returns_no_rows(spark):
    assert_rows_equal(find_exact_duplicates(documents(spark, {})), [])
