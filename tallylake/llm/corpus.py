"""Helpers for reading corpus tables and selecting the columns used by the operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylake.operators.joins import broadcast_if_small
from tallylake.sources.tables import table_path
from tallylake.workspace import write_temp_table, write_temp_table_with_count


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def or_empty(name: str) -> Column:
    """Cast a column to string and replace nulls with an empty string."""
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def select_document_texts(documents: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select ``doc_id``, ``text`` and any extra columns, dropping null IDs and treating null text as empty."""
    valid_documents = documents.filter(F.col("doc_id").isNotNull())
    return valid_documents.select(
        F.col("doc_id").cast("bigint"), or_empty("text").alias("text"), *extra_columns
    )


def select_page_sources(pages: DataFrame) -> DataFrame:
    """Select ``page_id``, ``url`` and ``html``. Only ``url`` can be null in the result."""
    valid_pages = pages.filter(F.col("page_id").isNotNull())
    return valid_pages.select(
        F.col("page_id").cast("bigint"),
        F.col("url").cast("string"),
        or_empty("html").alias("html"),
    )


def exclude_documents(documents: DataFrame, excluded: DataFrame) -> DataFrame:
    """Anti-join ``documents`` with ``excluded`` on ``doc_id``, keeping all columns and dropping null IDs.

    Document text is shuffled only if the measured size of the excluded IDs is too large to broadcast.
    """
    ids = broadcast_if_small(write_temp_table(excluded.select("doc_id"), "dropped"))
    return documents.filter(documents["doc_id"].isNotNull()).join(
        ids, documents["doc_id"] == ids["doc_id"], "anti"
    )


def drop_duplicate_rows(documents: DataFrame) -> DataFrame:
    """Deduplicate on ``doc_id`` and ``text``, keeping an arbitrary row. No text is shuffled if IDs are unique."""
    valid_documents = documents.filter(documents["doc_id"].isNotNull())
    duplicate_ids = (
        valid_documents.groupBy("doc_id")
        .count()
        .filter(F.col("count") > 1)
        .select("doc_id")
    )
    duplicate_ids, duplicate_id_count = write_temp_table_with_count(
        duplicate_ids, "repeated"
    )
    if not duplicate_id_count:
        return valid_documents
    duplicates = valid_documents.join(
        broadcast_if_small(duplicate_ids), "doc_id", "semi"
    )
    return exclude_documents(valid_documents, duplicate_ids).unionByName(
        duplicates.dropDuplicates(["doc_id", "text"])
    )


def sample_documents(documents: DataFrame, sample_size: int, seed: int) -> DataFrame:
    """Sample about ``sample_size`` rows by hashing ``doc_id``, or return all rows if there are fewer.

    Using only ``orderBy`` and ``limit`` would make every task send its top rows to a single partition.
    """
    return documents.filter(
        F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(max(1, documents.count())))
        < sample_size
    )
