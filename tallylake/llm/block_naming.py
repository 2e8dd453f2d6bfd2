"""Exact duplicate detection by deterministic block naming (after Karp, Miller and Rosenberg, 1972).

Texts are split into fixed-size blocks, which are sorted to assign each distinct block an integer id (its
"name"). Adjacent pairs of ids are then assigned ids in the same way, level by level, until one id remains
per document. Two documents end with the same id at the same level if and only if their bytes are equal:
hashes are used only for partitioning, never to test equality.

The texts are shuffled once, as blocks, and each later level has at most half the rows of the previous
one, rounded up per document. Only DataFrame functions are used.
"""

from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallylake.llm.corpus import select_document_texts
from tallylake.operators.skew import skew_aware_lookup_join
from tallylake.session import get_shuffle_partitions
from tallylake.workspace import write_temp_table

# A value id packs the hash bucket into its high bits and the value's dense rank in that bucket into its low bits.
BUCKET_BITS = 40
RANK_BITS = 23

MIN_FREQUENT_ROWS = 128
SAMPLED_ROWS_PER_FREQUENT_VALUE = 32


def find_exact_duplicates(documents: DataFrame, block_bytes: int = 2048) -> DataFrame:
    """Return one row per document: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are compared byte for byte, with null treated as empty. Each duplicate group keeps its largest ``doc_id``.
    The digest is for auditing only. Duplicate rows count as one document.
    """
    texts = select_document_texts(documents).select(
        "doc_id", F.col("text").cast("binary").alias("bytes")
    )
    width = (
        F.greatest(F.ceil(F.length("bytes") / block_bytes), F.lit(1))
        .cast("int")
        .alias("width")
    )
    metadata = write_temp_table(
        texts.select(
            "doc_id", width, F.sha2("bytes", 256).alias("text_sha256")
        ).distinct(),
        "facts",
    )
    document_count, block_count = metadata.agg(
        F.count(F.lit(1)), F.zeroifnull(F.sum("width"))
    ).first()

    blocks = (
        texts.select("doc_id", "bytes", width)
        .withColumn("position", F.explode(F.sequence(F.lit(0), F.col("width") - 1)))
        .withColumn(
            "value",
            F.substring("bytes", F.col("position") * block_bytes + 1, block_bytes),
        )
        .drop("bytes")
    )
    identities = _compute_document_identities(blocks, block_count)
    join_keys = ["level", "name"]
    groups = identities.groupBy(*join_keys).agg(
        F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")
    )
    duplicates = skew_aware_lookup_join(
        identities,
        groups.filter(F.col("group_size") > 1),
        join_keys,
        row_count=document_count,
    )
    keep_id = F.coalesce("keep_id", "doc_id")
    return metadata.join(duplicates, "doc_id", "left").select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (keep_id == F.col("doc_id")).alias("kept"),
        "text_sha256",
    )


def _compute_document_identities(values_df: DataFrame, row_count: int) -> DataFrame:
    """Reduce each document's ``width`` values, ordered by ``position``, to a final ``level`` and ``name``."""
    finished_dfs = []
    for level in count():
        value_ids = write_temp_table(
            _assign_value_ids(values_df, row_count), f"names-{level}"
        )
        finished_dfs.append(
            value_ids.filter(F.col("width") == 1).select(
                "doc_id", F.lit(level).alias("level"), "name"
            )
        )
        pending_df, is_left = (
            value_ids.filter(F.col("width") > 1),
            F.col("position") % 2 == 0,
        )
        row_count = pending_df.filter(is_left).count()
        if not row_count:
            return write_temp_table(
                reduce(DataFrame.union, finished_dfs).distinct(), "identities"
            )
        # 0 is never a value id, so it can pad the last pair of a document with an odd number of values.
        pair = F.array(
            *(
                F.zeroifnull(F.max(F.when(side, F.col("name"))))
                for side in (is_left, ~is_left)
            )
        )
        parent_cols = F.shiftright("position", 1).alias("position"), F.shiftright(
            F.col("width") + 1, 1
        ).alias("width")
        values_df = pending_df.groupBy("doc_id", *parent_cols).agg(pair.alias("value"))


def _assign_value_ids(values_df: DataFrame, row_count: int) -> DataFrame:
    """Replace each ``value`` with its integer id in the ``name`` column.

    To avoid skew, frequent values get negative ids before the shuffle, then are nulled out and distributed evenly.
    """
    is_rare = F.col("frequent_name").isNull()
    bucket = F.when(is_rare, _hash_bucket("value")).otherwise(
        _hash_bucket("doc_id", "position")
    )
    bucketed_df = _with_frequent_value_ids(values_df, row_count).withColumns(
        {"bucket": bucket, "value": F.when(is_rare, F.col("value"))}
    )
    rank = F.dense_rank().over(
        Window.partitionBy("bucket").orderBy(F.asc_nulls_last("value"))
    )
    value_id = F.when(
        F.col("rank") < 2**RANK_BITS, F.shiftleft("bucket", RANK_BITS) + F.col("rank")
    )
    value_id = F.coalesce(
        "frequent_name",
        value_id,
        F.raise_error("too many distinct blocks share one bucket"),
    )
    return bucketed_df.withColumn("rank", rank).select(
        "doc_id", "position", "width", value_id.alias("name")
    )


def _hash_bucket(*columns: str) -> Column:
    return F.shiftrightunsigned(F.xxhash64(*columns), 64 - BUCKET_BITS)


def _with_frequent_value_ids(values_df: DataFrame, row_count: int) -> DataFrame:
    """Add a ``frequent_name`` id to values that would fill half a shuffle partition, estimated from a row sample.

    Each such value makes up that share of the sample, so at most about two values per partition are broadcast.
    """
    row_threshold = max(
        MIN_FREQUENT_ROWS,
        row_count // (2 * get_shuffle_partitions(values_df.sparkSession)),
    )
    if row_count <= row_threshold:
        return values_df.withColumn("frequent_name", F.lit(None).cast("bigint"))
    in_sample = (
        F.pmod(F.xxhash64("position", "doc_id"), row_threshold)
        < SAMPLED_ROWS_PER_FREQUENT_VALUE
    )
    frequent_df = (
        values_df.filter(in_sample)
        .groupBy("value")
        .count()
        .filter(F.col("count") >= SAMPLED_ROWS_PER_FREQUENT_VALUE)
        .select(
            "value",
            (-F.row_number().over(Window.orderBy("value")))
            .cast("bigint")
            .alias("frequent_name"),
        )
    )
    return values_df.join(F.broadcast(frequent_df), "value", "left")
