"""SimHash fingerprints (Charikar, 2002) and near-duplicate search (Manku, Jain and Das Sarma, 2007).

For each of the 128 bits, a term adds its weight if its hash has that bit set and subtracts it
otherwise. Texts that share most of their terms have a small Hamming distance.

To find all fingerprints within a Hamming radius, the bits are split into blocks. Two such fingerprints differ
in at most ``radius`` blocks, so they share a bucket in a hash table keyed by the remaining blocks. There is
one table per combination of blocks. Only DataFrame functions are used.

Joins between tables that grow with the corpus use sort-merge join hints. Spark estimates the exploded keys to
be no larger than the compressed fingerprints they derive from, and would otherwise broadcast millions of them.
"""

from collections.abc import Iterable
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallylake.llm.corpus import select_document_texts
from tallylake.operators.skew import find_hot_keys, lookup_join
from tallylake.workspace import write_temp_table

FINGERPRINT_BITS = 128
HALVES = ("high", "low")
TERM_SEPARATOR_PATTERN = r"[\s\p{Punct}]+"

# A term's weight is its length times its count, both capped. Short words are the most common, so this
# stops them from dominating the fingerprint, and unlike document frequency it is corpus-independent.
MAX_LENGTH = 15
MAX_COUNT = 2

# Each 64-bit sum packs the 32-bit counters of two fingerprint bits; a text's weight never exceeds its length.
LANES = 32
LANE_ONES = 2**32 + 1

TILE_ROWS = 256


def fingerprint_documents(documents: DataFrame) -> DataFrame:
    """Return one row per ``doc_id`` with the ``fingerprint`` of its full text as 32 hexadecimal digits.

    The text is lowercased and split into terms on whitespace and ASCII punctuation. Ties produce a 0
    bit, so null or empty text has fingerprint 0. Duplicate rows count as one document.
    """
    terms = F.array_remove(F.split(F.lower("text"), TERM_SEPARATOR_PATTERN), "")
    # Store each term's length in the low four bits of its hash, so the terms can be sorted as plain integers.
    hashes = F.transform(
        terms,
        lambda term: F.xxhash64(term).bitwiseAND(~MAX_LENGTH)
        + F.least(F.length(term), F.lit(MAX_LENGTH)),
    )
    capped_hashes = F.filter(
        "hashes", lambda term, i: ~term.eqNullSafe(F.get("hashes", i - MAX_COUNT))
    )
    weighted_terms = (
        select_document_texts(documents)
        .select("doc_id", F.sort_array(hashes).alias("hashes"))
        .select("doc_id", F.explode_outer(capped_hashes).alias("term"))
        .select(
            "doc_id",
            F.zeroifnull("term").bitwiseAND(MAX_LENGTH).alias("weight"),
            *(
                F.xxhash64("term", F.lit(i)).alias(half)
                for i, half in enumerate(HALVES)
            ),
        )
    )
    weight_sums = weighted_terms.groupBy("doc_id").agg(
        F.sum("weight").alias("weight"), *map(_sum_bit_weights, HALVES)
    )
    hex_halves = (F.lpad(F.hex(_majority_bits(half)), 16, "0") for half in HALVES)
    return weight_sums.select(
        "doc_id", F.lower(F.concat(*hex_halves)).alias("fingerprint")
    )


def _sum_bit_weights(half: str) -> Column:
    """Sum the weights of the terms that set each bit of a 64-bit half, packing two counters per array element."""
    lane_weights = (
        F.shiftrightunsigned(half, lane).bitwiseAND(LANE_ONES) * F.col("weight")
        for lane in range(LANES)
    )
    return F.array(*map(F.sum, lane_weights)).alias(half)


def _majority_bits(half: str) -> Column:
    """Build a 64-bit half of the fingerprint, setting each bit whose counter exceeds 50% of the total weight."""

    def lane_bits(packed_sums: Column, lane: Column) -> Column:
        bit_weights = packed_sums.bitwiseAND(2**LANES - 1), F.shiftrightunsigned(
            packed_sums, LANES
        )
        lower, upper = (
            (2 * weight > F.col("weight")).cast("bigint") for weight in bit_weights
        )
        return F.call_function("shiftleft", F.shiftleft(upper, LANES) + lower, lane)

    zero = F.lit(0).cast("bigint")
    return F.aggregate(
        F.transform(half, lane_bits), zero, lambda acc, bits: acc.bitwiseOR(bits)
    )


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the fraction of matching fingerprint bits: 1 for identical texts, about 0.5 for unrelated ones."""
    return 1 - _hamming_distance(_bits(left), _bits(right)) / FINGERPRINT_BITS


def group_by_fingerprint(fingerprints: DataFrame) -> DataFrame:
    """Return one row per non-null ``fingerprint``, with its minimum ``doc_id`` as ``class_id`` and its ``class_size``."""
    non_null = fingerprints.filter(F.col("fingerprint").isNotNull())
    return non_null.groupBy("fingerprint").agg(
        F.min("doc_id").alias("class_id"), F.count(F.lit(1)).alias("class_size")
    )


def find_near_pairs(classes: DataFrame, radius: int = 6, blocks: int = 8) -> DataFrame:
    """Find all pairs of classes from ``group_by_fingerprint`` within the Hamming radius.

    Returns each pair once, as ``class_id`` < ``other_id``, with its ``distance``. Increasing ``blocks``
    creates more hash tables with longer keys, which pays off beyond billions of fingerprints.
    """
    pairs = _find_matches(write_temp_table(classes, "classes"), radius, blocks).select(
        "class_id", F.inline("matches")
    )
    return pairs.filter(F.col("class_id") < F.col("other_id")).select(
        "class_id", "other_id", "distance"
    )


def with_neighbours(
    fingerprints: DataFrame, radius: int = 6, blocks: int = 8
) -> DataFrame:
    """Add near-duplicate statistics to a materialized table of ``doc_id`` and ``fingerprint``.

    Returns those two columns plus ``class_id``, ``n_near`` (the number of other documents within the radius) and
    ``nearest_class_id`` (the closest other class within the radius, or null; ties go to the smallest id).
    """
    classes = write_temp_table(group_by_fingerprint(fingerprints), "classes")
    neighbour_count = F.aggregate(
        "matches.other_size", F.lit(0).cast("bigint"), lambda acc, size: acc + size
    )
    neighbour_stats = (
        _find_matches(classes, radius, blocks)
        .groupBy("class_id")
        .agg(
            F.sum(neighbour_count).alias("in_reach"),
            F.min(F.array_min("matches"))["other_id"].alias("nearest_class_id"),
        )
    )
    class_stats = classes.join(
        neighbour_stats.hint("merge"), "class_id", "left"
    ).select(
        "fingerprint",
        "class_id",
        (F.col("class_size") - 1 + F.zeroifnull("in_reach")).alias("n_near"),
        "nearest_class_id",
    )
    return _shuffled_lookup(
        fingerprints.select("doc_id", "fingerprint"),
        class_stats,
        ["fingerprint"],
        "left",
    )


def _shuffled_lookup(
    rows: DataFrame, lookup_df: DataFrame, keys: list[str], how: str = "inner"
) -> DataFrame:
    """Run ``lookup_join`` with a sort-merge hint, broadcasting only the size-checked lookup rows for hot keys."""
    return lookup_join(rows.hint("merge"), lookup_df, find_hot_keys(rows, keys), how)


def _find_matches(classes: DataFrame, radius: int, blocks: int) -> DataFrame:
    """Return rows of ``class_id`` and ``matches`` arrays that together list each other class within the radius once.

    Buckets are split into tiles of about ``TILE_ROWS`` entries. Each pair of tiles in a bucket becomes one row, and
    these rows are distributed evenly, so a skewed bucket neither overloads one task nor emits a row per non-match.
    """
    if not 0 <= radius < blocks <= FINGERPRINT_BITS:
        raise ValueError(
            f"there must be more blocks than the radius, and {FINGERPRINT_BITS} at most"
        )
    key_masks, skipped_masks = _build_table_masks(radius, blocks)
    keys = F.transform(
        key_masks,
        lambda mask: F.xxhash64(
            *(F.col("bits")[h].bitwiseAND(mask[h]) for h in HALVES)
        ),
    )
    entries = classes.select(
        "class_id", "class_size", _bits("fingerprint").alias("bits")
    )
    keyed = entries.select("class_id", F.posexplode(keys).alias("table", "key"))
    bucket_cols = ["table", "key"]
    candidate_buckets = keyed.groupBy(*bucket_cols).count().filter(F.col("count") > 1)
    tiles = write_temp_table(
        _shuffled_lookup(keyed, candidate_buckets, bucket_cols)
        .join(entries.hint("merge"), "class_id")
        .withColumn("tiles", F.ceil(F.col("count") / TILE_ROWS))
        .groupBy(
            *bucket_cols,
            "tiles",
            F.pmod(F.xxhash64("class_id"), F.col("tiles")).alias("tile"),
        )
        .agg(F.collect_list(F.struct(*entries.columns)).alias("entries")),
        "tiles",
    )

    self_pairs = tiles.filter(F.col("tiles") == 1).select(
        "table", "entries", F.col("entries").alias("others")
    )
    left = tiles.filter(F.col("tiles") > 1).withColumn(
        "facing", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))
    )
    right = left.select(*bucket_cols, "facing", "tile", "entries").toDF(
        *bucket_cols, "tile", "facing", "others"
    )
    tile_pairs = self_pairs.union(
        left.join(right.hint("merge"), [*bucket_cols, "tile", "facing"]).select(
            *self_pairs.columns
        )
    )

    def is_match(other: Column) -> Column:
        # Deduplicate across tables: count a pair only in the table keyed by its first matching blocks.
        is_first = F.forall(
            skipped_masks[F.col("table")],
            lambda mask: _differs_under_mask(F.col("bits"), other["bits"], mask),
        )
        return (
            _hamming_distance(F.col("bits"), other["bits"]).between(1, radius)
            & is_first
        )

    def build_match(other: Column) -> Column:
        distance = _hamming_distance(F.col("bits"), other["bits"]).alias("distance")
        return F.struct(
            distance,
            other["class_id"].alias("other_id"),
            other["class_size"].alias("other_size"),
        )

    probes = tile_pairs.select("table", "others", F.inline("entries"))
    return probes.select(
        "class_id",
        F.transform(F.filter("others", is_match), build_match).alias("matches"),
    )


def _build_table_masks(radius: int, blocks: int) -> tuple[Column, Column]:
    """Return each hash table's key mask and the masks of the blocks it skips before its last key block."""
    masks = [
        2 ** (FINGERPRINT_BITS * (block + 1) // blocks)
        - 2 ** (FINGERPRINT_BITS * block // blocks)
        for block in range(blocks)
    ]
    combos = list(combinations(masks, blocks - radius))
    skipped_masks = (
        [mask for mask in masks if mask < combo[-1] and mask not in combo]
        for combo in combos
    )
    return _masks_literal(map(sum, combos)), F.array(
        *map(_masks_literal, skipped_masks)
    )


def _masks_literal(values: Iterable[int]) -> Column:
    signed_halves = (
        [int.from_bytes(value.to_bytes(16)[i : i + 8], signed=True) for i in (0, 8)]
        for value in values
    )
    structs = ", ".join(f"struct({high}L, {low}L)" for high, low in signed_halves)
    return F.expr(f"array({structs})").cast("array<struct<high: bigint, low: bigint>>")


def _bits(fingerprint: Column | str) -> Column:
    hex_halves = (F.substring(fingerprint, 1 + 16 * i, 16) for i in range(len(HALVES)))
    return F.struct(
        *(
            F.conv(digits, 16, -10).cast("bigint").alias(half)
            for digits, half in zip(hex_halves, HALVES)
        )
    )


def _hamming_distance(left: Column, right: Column) -> Column:
    return reduce(
        Column.__add__,
        (F.bit_count(left[half].bitwiseXOR(right[half])) for half in HALVES),
    )


def _differs_under_mask(left: Column, right: Column, mask: Column) -> Column:
    high, low = (
        left[half].bitwiseXOR(right[half]).bitwiseAND(mask[half]) for half in HALVES
    )
    return high.bitwiseOR(low) != 0
