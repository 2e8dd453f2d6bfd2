"""Token counts per document field or section, computed by encoding the full text once.

Encoding each section separately would miscount, since tokens can span section boundaries. Instead, each
token's character span is joined to the sections it overlaps. An allocation rule assigns each token that
crosses a boundary to one section, so the section counts always sum to the document total:

- ``first``: the section containing the token's first character;
- ``last``: the section containing its last character;
- ``majority``: the section containing the most of its characters, with ties going to the earliest.

Positions are zero-based code point offsets with exclusive ends. Each document is joined to its sections
within a single task, so no shuffle is needed.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallylake.llm.batches import (
    Columns,
    sizes_to_offsets,
    enumerate_items,
    get_bytes_and_offsets,
    map_batches,
)
from tallylake.llm.corpus import select_document_texts, or_empty
from tallylake.llm.tokenizing import TokenizerFile

ALLOCATION_RULES = ("first", "last", "majority")
NO_SECTION = -1
TOKEN_COUNT_SCHEMA = "doc_id bigint, section int, start bigint, end bigint, n_tokens bigint, n_crossing bigint"


class Sections(NamedTuple):
    """Ordered, contiguous sections covering a batch of texts; ``start`` is relative to the start of the batch."""

    row: np.ndarray
    number: np.ndarray
    start: np.ndarray


def count_by_paragraph(
    documents: DataFrame, tokenizer: TokenizerFile, rule: str = "majority"
) -> DataFrame:
    """Count tokens per paragraph, where a paragraph is a line plus its trailing newlines.

    Returns ``doc_id``, ``section`` (zero-based), ``start``, ``end``, ``n_tokens`` (tokens allocated to the
    paragraph) and ``n_crossing`` (tokens only partly inside it). Null or empty text yields one paragraph with
    no tokens. Input rows are not deduplicated.
    """
    return _count_tokens(
        select_document_texts(documents), tokenizer, _find_paragraph_sections, rule
    )


def count_by_span(
    documents: DataFrame,
    tokenizer: TokenizerFile,
    spans: Column,
    rule: str = "majority",
) -> DataFrame:
    """Count tokens like ``count_by_paragraph``, with sections given as an array of ``start``/``end`` structs.

    ``section`` is the array index. Spans are clipped to the text and truncated at the start of the next
    span; null bounds default to 0. Each gap not covered by a span gets its own row with section -1.
    """
    bounds = F.transform(
        spans,
        lambda span: F.struct(
            *(
                F.zeroifnull(span[name]).cast("bigint").alias(name)
                for name in ("start", "end")
            )
        ),
    )
    return _count_tokens(
        select_document_texts(documents, F.coalesce(bounds, F.array()).alias("spans")),
        tokenizer,
        _find_span_sections,
        rule,
    )


def count_by_field(
    df: DataFrame,
    tokenizer: TokenizerFile,
    fields: Sequence[str],
    separator: str = "\n",
    rule: str = "majority",
) -> DataFrame:
    """Concatenate text columns with ``separator`` into one document per row, and count tokens per ``field``.

    Null fields are treated as empty. Separators get their own rows, with a null ``field``.
    """
    spans, start = [], F.lit(0)
    for name in fields:
        end = start + F.length(or_empty(name))
        spans.append(F.struct(start.alias("start"), end.alias("end")))
        start = end + len(separator)
    text = F.concat_ws(separator, *map(or_empty, fields))
    documents = df.select("doc_id", text.alias("text"), F.array(*spans).alias("spans"))
    counts = count_by_span(documents, tokenizer, F.col("spans"), rule)
    return counts.withColumn("field", F.get(F.lit(list(fields)), "section"))


def _count_tokens(
    texts: DataFrame,
    tokenizer: TokenizerFile,
    find_sections: Callable[[pa.RecordBatch, np.ndarray, np.ndarray], Sections],
    rule: str,
) -> DataFrame:
    if rule not in ALLOCATION_RULES:
        raise ValueError(f"the rule must be one of {', '.join(ALLOCATION_RULES)}")
    tokenizer_bc = texts.sparkSession.sparkContext.broadcast(tokenizer)

    def count_batch(batch: pa.RecordBatch) -> Columns:
        content, bounds = get_bytes_and_offsets(batch["text"])
        is_lead_byte = (content & 0xC0) != 0x80
        char_offsets = sizes_to_offsets(is_lead_byte)
        token_bounds = sizes_to_offsets(
            tokenizer_bc.value.token_bytes[tokenizer_bc.value.encode(batch["text"])[0]]
        )
        # A token containing only part of a multibyte character spans the whole character.
        token_start = char_offsets[token_bounds[:-1] + 1] - 1
        token_end = char_offsets[token_bounds[1:]]
        sections = find_sections(batch, content[is_lead_byte], char_offsets[bounds])
        edges = np.append(sections.start, char_offsets[-1])
        doc_start = char_offsets[bounds[sections.row]]
        n_tokens, n_crossing = _allocate_tokens(token_start, token_end, edges, rule)
        doc_ids = batch["doc_id"].take(sections.row)
        return (
            doc_ids,
            sections.number,
            edges[:-1] - doc_start,
            edges[1:] - doc_start,
            n_tokens,
            n_crossing,
        )

    return map_batches(
        texts.withColumn("text", F.make_valid_utf8("text")),
        count_batch,
        TOKEN_COUNT_SCHEMA,
    )


def _allocate_tokens(
    start: np.ndarray, end: np.ndarray, edges: np.ndarray, rule: str
) -> tuple[np.ndarray, np.ndarray]:
    """Join token spans to the sections between ``edges``; return allocated and crossing token counts per section."""
    first = np.searchsorted(edges, start, "right") - 1
    last = np.searchsorted(edges, end, "left") - 1
    crossing = np.flatnonzero(first != last)
    crossing_idx, section_offset = enumerate_items(last[crossing] - first[crossing] + 1)
    token = crossing[crossing_idx]
    section = first[token] + section_offset
    overlap = np.minimum(end[token], edges[section + 1]) - np.maximum(
        start[token], edges[section]
    )
    assignments = last if rule == "last" else first
    if rule == "majority":
        assignments[crossing] = section[np.lexsort((-overlap, token))][
            section_offset == 0
        ]
    return np.bincount(assignments, minlength=len(edges) - 1), np.bincount(
        section[overlap > 0], minlength=len(edges) - 1
    )


def _find_paragraph_sections(
    batch: pa.RecordBatch, lead_bytes: np.ndarray, bounds: np.ndarray
) -> Sections:
    is_newline = lead_bytes == ord("\n")
    interior_starts = np.setdiff1d(
        np.flatnonzero(is_newline[:-1] & ~is_newline[1:]) + 1, bounds
    )
    row, number = enumerate_items(np.diff(np.searchsorted(interior_starts, bounds)) + 1)
    return Sections(
        row, number, np.sort(np.concatenate([bounds[:-1], interior_starts]))
    )


def _find_span_sections(
    batch: pa.RecordBatch, lead_bytes: np.ndarray, bounds: np.ndarray
) -> Sections:
    spans = batch["spans"].flatten()
    sizes = np.diff(bounds)
    rows = np.arange(len(batch))
    row, number = enumerate_items(batch["spans"].value_lengths().to_numpy())
    start, end = (
        bounds[row] + np.clip(spans.field(name).to_numpy(), 0, sizes[row])
        for name in ("start", "end")
    )
    order = np.lexsort((end, start, row))
    number, start = number[order], start[order]
    end = np.clip(end[order], start, np.append(start, bounds[-1])[1:])
    # Insert a gap section at the start of each text and after each span, then drop the empty gaps.
    all_rows = np.concatenate([rows, np.repeat(row, 2)])
    order = np.argsort(all_rows, kind="stable")
    numbers = np.concatenate(
        [
            np.full_like(rows, NO_SECTION),
            np.c_[number, np.full_like(row, NO_SECTION)].ravel(),
        ]
    )[order]
    starts = np.concatenate([bounds[:-1], np.c_[start, end].ravel()])[order]
    keep_mask = (numbers != NO_SECTION) | (np.diff(starts, append=bounds[-1]) > 0)
    return Sections(all_rows[order][keep_mask], numbers[keep_mask], starts[keep_mask])
