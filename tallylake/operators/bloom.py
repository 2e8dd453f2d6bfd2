"""A blocked Bloom filter (Putze, Sanders and Singler, 2007) stored as a Parquet table.

Each row is one 256-bit block, and all bits for a key fall in the same block. The filter is built with an
aggregation and probed with a join, so it can be far larger than a single machine's memory.
"""

import json
import math
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallylake.schemas import quoted
from tallylake.sources.files import Folder

# Setting two bits in each of four words, at 16 bits per key, gives a false positive rate of about 0.15%.
WORD_COLUMNS = ("_word_0", "_word_1", "_word_2", "_word_3")
KEYS_PER_BLOCK = 16
BLOCK_SCHEMA = ", ".join(f"{name} bigint" for name in ("_block", *WORD_COLUMNS))
SIZE_FILE = "_size.json"

# Prefilters are broadcast, at about 64 bytes per block. This limit is enough for 16 million keys.
MAX_PREFILTER_BLOCKS = 2**20


def write_bloom_filter(df: DataFrame, key: str, path: str) -> None:
    """Write a Bloom filter of the non-null values of ``key``, using about two bytes per row."""
    keys_df = df.select(key).dropna()
    num_blocks = max(1, math.ceil(df.count() / KEYS_PER_BLOCK))
    _build_filter(keys_df, key, num_blocks).write.parquet(path)
    Folder(df.sparkSession, path).publish_text(
        SIZE_FILE, json.dumps({"blocks": num_blocks})
    )


def with_bloom_membership(
    df: DataFrame, key: str, path: str, output_col: str
) -> DataFrame:
    """Add ``output_col``, true for every stored key and for rare false positives. Keys should be distinct."""
    spark = df.sparkSession
    num_blocks = json.loads(Folder(spark, path).read_text(SIZE_FILE))["blocks"]
    return _probe_filter(
        df, key, spark.read.schema(BLOCK_SCHEMA).parquet(path), num_blocks, output_col
    )


def split_by_bloom_filter(
    df: DataFrame, keys_df: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into rows whose ``key`` may be in the materialized ``keys_df`` and the rest.

    Null is treated as a regular key. The filter size is capped, so extra keys only raise the false positive rate.
    """
    num_blocks = min(max(1, keys_df.count()), MAX_PREFILTER_BLOCKS)
    probed_df = _probe_filter(
        df,
        key,
        F.broadcast(_build_filter(keys_df, key, num_blocks)),
        num_blocks,
        "_may_match",
    )
    return probed_df.filter("_may_match").drop("_may_match"), probed_df.filter(
        "NOT _may_match"
    ).drop("_may_match")


def _build_filter(keys_df: DataFrame, key: str, num_blocks: int) -> DataFrame:
    words = (F.bit_or(mask).alias(word) for word, mask in _masks().items())
    return _with_hashes(keys_df, key, num_blocks).groupBy("_block").agg(*words)


def _probe_filter(
    df: DataFrame, key: str, bloom_filter: DataFrame, num_blocks: int, output_col: str
) -> DataFrame:
    all_bits_set = reduce(
        and_, (F.col(word).bitwiseAND(mask) == mask for word, mask in _masks().items())
    )
    joined_df = _with_hashes(df, key, num_blocks).join(bloom_filter, "_block", "left")
    return joined_df.select(
        *map(quoted, df.columns),
        F.coalesce(all_bits_set, F.lit(False)).alias(output_col),
    )


def _with_hashes(df: DataFrame, key: str, num_blocks: int) -> DataFrame:
    return df.withColumns(
        {
            "_block": F.pmod(F.xxhash64(key), F.lit(num_blocks)),
            "_bits": F.xxhash64(key, F.lit(1)),
        }
    )


def _masks() -> dict[str, Column]:
    """Return the mask of the two bits a key sets in each word. Each position is taken from six bits of the hash."""
    bits = [
        F.expr(f"shiftleft(1L, int((_bits >> {6 * n}) & 63))")
        for n in range(2 * len(WORD_COLUMNS))
    ]
    return {
        word: bit_a.bitwiseOR(bit_b)
        for word, bit_a, bit_b in zip(WORD_COLUMNS, bits[::2], bits[1::2])
    }
