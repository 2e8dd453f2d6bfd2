"""Small test corpora. All texts are synthetic, and the edge cases are intentional."""

import random
from collections.abc import Iterable, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\v\f ",
    "one",
    "Same words here",
    "Same words here",
    "same\twords  HERE\n",
    "it's we'll  they're\n\n\n  x  y   z 　 w\x1c \x85 end  ",
    "naïve Café ÉCOLE 日本語のテキスト 🛒🛒 é à ß",
    "nul\x00byte <|endoftext|> 12345.678 ١٢٣",
    "x" * 5000,
    " " * 3000 + "after a long gap",
]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "score predicted kept keep_id group_size component_id length piece ids offset sequence_id value name width "
    "weight group digest root fingerprint term high paragraph spans host payload original label draw bytes count"
).split()


def generate_prose(rng: random.Random, num_words: int) -> str:
    """Generate sentences of synthetic words mixed with common stop words."""
    syllables = "an ble er in on th st re ou ly ed ing tion wh ha".split()

    def random_word() -> str:
        if rng.random() < 0.25:
            return rng.choice(["the", "of", "and", "to"])
        return "".join(rng.choices(syllables, k=rng.randint(2, 4))) + rng.choice(
            ["", "", "", "", "", "", ",", "."]
        )

    return " ".join(random_word() for _ in range(num_words))


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split()
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"edit{rng.getrandbits(40)}"
    return " ".join(words)


def build_edge_case_corpus() -> dict[int, str | None]:
    """Return edge-case texts, prose and one text longer than a batch, keyed by positive and negative ids."""
    rng = random.Random(1)
    long_text = "\n".join([generate_prose(rng, 2000)] * 180)
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_prose(rng, num_words) for num_words in (3, 40, 300, 900)),
        long_text,
    ]
    return {(index - 3) * 10**17 + 1: text for index, text in enumerate(texts)}


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("clash")))


def documents(
    spark: SparkSession, texts: Mapping[int, str | None] | Iterable[tuple]
) -> DataFrame:
    """Create a documents DataFrame, adding a row with a null id and columns with conflicting names."""
    ids, values = zip(
        *(texts.items() if isinstance(texts, Mapping) else texts), (None, "no id")
    )
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(values, pa.string())}
    )
    return add_conflicting_columns(spark.createDataFrame(table))


def pages(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a pages DataFrame, adding a row with a null id and columns with conflicting names."""
    ids, urls, html_sources = zip(*rows, (None, "http://no.id/", "<p>no id</p>"))
    table = pa.table(
        {"page_id": pa.array(ids, pa.int64()), "url": urls, "html": html_sources}
    )
    return add_conflicting_columns(spark.createDataFrame(table))
