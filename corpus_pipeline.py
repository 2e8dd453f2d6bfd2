"""Build packed training sequences from raw documents: quality filtering, exact and near deduplication, packing.

Each stage takes the session, the previous stage's output, and the corpus directory. All but the last
return the retained documents with every input column, regardless of its name. Null text is treated as
empty, rows with a null id are dropped, and empty input produces empty output. Duplicate rows are kept or
dropped together until exact deduplication reduces them to one. Different texts must have different ids.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylake.llm.block_naming import find_exact_duplicates
from tallylake.llm.corpus import (
    read_corpus_table,
    exclude_documents,
    drop_duplicate_rows,
)
from tallylake.llm.minhash import find_near_duplicates
from tallylake.llm.packing import pack_pieces
from tallylake.llm.queries import (
    SEQUENCE_TOKENS,
    train_and_score_quality,
    build_training_pieces,
)
from tallylake.session import build_session
from tallylake.workspace import write_temp_table


def drop_poor_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the corpus labels and drop the documents it rejects."""
    scores = train_and_score_quality(docs, read_corpus_table(spark, sf_dir, "labels"))
    return exclude_documents(docs, scores.filter(F.col("predicted") == 0))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents with the very same text, keep the one with the largest id, and that only once."""
    docs = drop_duplicate_rows(docs)
    return exclude_documents(docs, find_exact_duplicates(docs).filter(~F.col("kept")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster documents linked by 80% overlap of their five-word shingles and keep the smallest id per cluster."""
    return exclude_documents(docs, find_near_duplicates(docs).filter(~F.col("kept")))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its position in a training sequence and its packed token ids."""
    packed_df = pack_pieces(build_training_pieces(docs), SEQUENCE_TOKENS)
    return packed_df.select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("quality", drop_poor_documents),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus, materializing intermediate results in the shared workspace."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *filter_stages, (_, last_stage) = STAGES
    for name, stage in filter_stages:
        docs = write_temp_table(stage(spark, docs, sf_dir), name)
    return last_stage(spark, docs, sf_dir)


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus", help="the folder of documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the packed pieces")
    args = parser.parse_args()
    run(build_session("corpus pipeline"), args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
