"""Extract the main text of web pages by removing each site's template.

Every subtree of every page is hashed, and Spark counts the pages per host that contain each hash. Subtrees that
are frequent within a host or one of its sections are removed, which catches menus, notices and footers regardless
of their markup. Boilerplate that varies between pages, such as ads and reader comments, cannot be detected by
frequency. It is identified by its tag, role or class, or by its position outside the page's article.

Pages are parsed twice so that only hashes are shuffled, and counts are partially aggregated before the shuffle.
"""

import re
from collections.abc import Collection, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import accumulate, compress, groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_digest

from tallylake.llm.batches import Columns, map_batches
from tallylake.llm.corpus import select_page_sources
from tallylake.llm.html_outline import (
    BLOCK_BREAK,
    INLINE_TAGS,
    Element,
    Outline,
    remove_whitespace,
)
from tallylake.operators.skew import broadcast_or_lookup_join
from tallylake.workspace import write_temp_table

HOST_PATTERN = (
    r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:\s]+)"
)
# The first directory in the URL path, which often identifies a language or department with its own template.
SECTION_PATTERN = r"^[^/?#]*//[^/?#]*/([^/?#]*)/"

LANDMARKS = ("article", "main", "title")

# Tags, ARIA roles and class or id tokens that indicate boilerplate.
BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form menu nav object select svg template video".split()
)
BOILERPLATE_ROLES = frozenset(
    "alert banner complementary contentinfo dialog form menu menubar navigation search".split()
)
BOILERPLATE_NAMES = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies footer "
    "masthead menu modal nav navbar navigation newsletter notice pagination popup promo related share sidebar social "
    "sponsor sponsored subscribe".split()
)
# Prefixes of classes that describe the layout or a post's topics rather than the element's purpose.
DESCRIPTIVE_PREFIXES = ("has-", "no-", "with-", "tag-", "category-")
CAMEL_CASE_BOUNDARY = re.compile("(?<=[a-z]{2})(?=[A-Z][a-z]{2})")
ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")

# Sentinel added to every page's subtree list, so its count equals the host's total page count.
ALL_PAGES_KEY = b""


@dataclass(frozen=True)
class TemplateThreshold:
    """Minimum count and fraction of a host's or section's pages that must contain a subtree to mark it as template."""

    pages: int
    share: float

    def is_met(self, total_column: str = "host_pages") -> Column:
        return (F.col("pages") >= self.pages) & (
            F.col("pages") >= self.share * F.col(total_column)
        )


# Authors also repeat sentences, so article text counts as template only if it appears on nearly every page.
AROUND_ARTICLE_THRESHOLD = TemplateThreshold(pages=3, share=0.3)
INSIDE_ARTICLE_THRESHOLD = TemplateThreshold(pages=10, share=0.9)
# A small directory may contain only versions of the same text, so sections require more pages than hosts.
SECTION_THRESHOLD = TemplateThreshold(pages=10, share=0.3)
# Outside articles, this page count is sufficient regardless of host size, because URLs do not reveal every section.
PAGE_COUNT_THRESHOLD = 100


def extract_main_text(
    pages: DataFrame,
    around_threshold: TemplateThreshold = AROUND_ARTICLE_THRESHOLD,
    inside_threshold: TemplateThreshold = INSIDE_ARTICLE_THRESHOLD,
    section_threshold: TemplateThreshold = SECTION_THRESHOLD,
    page_count_threshold: int = PAGE_COUNT_THRESHOLD,
) -> DataFrame:
    """Return one row per page with ``page_id``, ``url``, the main ``text`` and its length ``n_chars``.

    Character references are decoded, whitespace is collapsed within each block, and blocks are joined with a
    blank line. Null HTML yields an empty string. Pages without a host have no template. Duplicate pages are
    counted once, so they never cause their article to be treated as template. Duplicate rows are each extracted.
    """
    sources = _with_hosts(pages)
    page_subtrees = extract_subtrees(pages)
    frequent_subtrees = write_temp_table(
        count_subtrees(
            page_subtrees,
            min(
                around_threshold.pages,
                inside_threshold.pages,
                section_threshold.pages,
                page_count_threshold,
            ),
        ),
        "subtrees",
    )
    host_sizes = frequent_subtrees.filter(F.col("subtree") == ALL_PAGES_KEY).select(
        "host", F.col("pages").alias("host_pages")
    )
    subtree_counts = broadcast_or_lookup_join(
        frequent_subtrees.filter(F.col("subtree") != ALL_PAGES_KEY),
        host_sizes,
        ["host"],
    )
    # Each host's list size is bounded by its average subtree count per page divided by the threshold's share.
    host_templates = (
        subtree_counts.filter(around_threshold.is_met() | inside_threshold.is_met())
        .groupBy("host")
        .agg(
            *(
                F.collect_list(F.when(threshold.is_met(), F.col("subtree")))
                for threshold in (around_threshold, inside_threshold)
            )
        )
        .toDF("host", "around", "inside")
    )
    local_templates = _find_local_templates(
        page_subtrees,
        subtree_counts.filter(F.col("exposed") & ~around_threshold.is_met()),
        section_threshold,
        page_count_threshold,
    )
    with_templates = broadcast_or_lookup_join(
        sources,
        write_temp_table(local_templates, "local-templates"),
        ["host", "section", "page_id"],
        "left",
    )
    with_templates = broadcast_or_lookup_join(
        with_templates,
        write_temp_table(host_templates, "templates"),
        ["host"],
        "left",
        sampled=sources,
    )
    texts = map_batches(
        with_templates,
        _extract_text_batch,
        "page_id bigint, url string, text string",
        sized_by="html",
    )
    return texts.withColumn("n_chars", F.length("text").cast("bigint"))


def extract_subtrees(pages: DataFrame) -> DataFrame:
    """Return one row per ``subtree`` of each page that has a host. See ``Page.exposed`` for the ``exposed`` flag."""
    pages_with_host = _with_hosts(pages).filter(F.col("host").isNotNull()).drop("url")
    schema = "host string, section string, page_id bigint, page binary, subtrees array<binary>, n_exposed int"
    page_hashes = write_temp_table(
        map_batches(pages_with_host, _hash_subtrees, schema, sized_by="html"), "hashes"
    )
    return (
        page_hashes.select("*", F.posexplode("subtrees").alias("place", "subtree"))
        .withColumn("exposed", F.col("place") < F.col("n_exposed"))
        .drop("subtrees", "n_exposed", "place")
    )


def count_subtrees(page_subtrees: DataFrame, min_pages: int) -> DataFrame:
    """Count distinct ``pages`` per ``host`` and ``subtree``, keeping counts of at least ``min_pages``."""
    return (
        page_subtrees.groupBy("host", "subtree")
        .agg(
            F.count_distinct("page").alias("pages"),
            F.bool_or("exposed").alias("exposed"),
        )
        .filter(F.col("pages") >= min_pages)
    )


def _find_local_templates(
    page_subtrees: DataFrame,
    subtree_counts: DataFrame,
    section_threshold: TemplateThreshold,
    page_count_threshold: int,
) -> DataFrame:
    """Collect each page's candidate subtrees that meet the section or page count threshold into ``local``.

    The number of these subtrees per host is unbounded, so they are joined to their pages, not collected by host.
    """
    section_keys = ["host", "section", "subtree"]
    distinct_pages = F.count_distinct("page")
    candidates = subtree_counts.filter(
        F.col("pages") >= min(section_threshold.pages, page_count_threshold)
    ).select(
        "host", "subtree", (F.col("pages") >= page_count_threshold).alias("widespread")
    )
    section_counts = (
        broadcast_or_lookup_join(
            page_subtrees,
            write_temp_table(candidates, "candidates"),
            ["host", "subtree"],
        )
        .groupBy(*section_keys, "widespread")
        .agg(distinct_pages.alias("pages"))
    )
    section_sizes = (
        page_subtrees.filter(F.col("subtree") == ALL_PAGES_KEY)
        .groupBy("host", "section")
        .agg(distinct_pages.alias("size"))
    )
    templates = (
        broadcast_or_lookup_join(
            write_temp_table(section_counts, "section-subtrees"),
            write_temp_table(section_sizes, "sections"),
            ["host", "section"],
        )
        .filter(F.col("widespread") | section_threshold.is_met("size"))
        .select(*section_keys)
    )
    return (
        broadcast_or_lookup_join(
            page_subtrees.filter("exposed"),
            write_temp_table(templates, "section-templates"),
            section_keys,
        )
        .groupBy("host", "section", "page_id")
        .agg(F.collect_set("subtree").alias("local"))
    )


def _with_hosts(pages: DataFrame) -> DataFrame:
    host = F.nullif(F.lower(F.regexp_extract("url", HOST_PATTERN, 1)), F.lit(""))
    section = F.regexp_extract("url", SECTION_PATTERN, 1)
    return select_page_sources(pages).withColumns(
        {"host": host, "section": section, "html": F.col("html").cast("binary")}
    )


def _parse_pages(batch: pa.RecordBatch) -> Iterator["Page"]:
    return (Page(html.decode(errors="replace")) for html in batch["html"].to_pylist())


def _hash_subtrees(batch: pa.RecordBatch) -> Columns:
    def hash_page(page: Page) -> tuple[bytes, list[bytes], int]:
        exposed = page.exposed()
        return (
            page.identity(),
            [*exposed, *set(page.subtrees()) - exposed],
            len(exposed),
        )

    return (
        batch["host"],
        batch["section"],
        batch["page_id"],
        *zip(*map(hash_page, _parse_pages(batch))),
    )


def _extract_text_batch(batch: pa.RecordBatch) -> Columns:
    def iter_hash_sets(column_name: str) -> Iterator[set[bytes]]:
        return (set(subtrees.as_py() or ()) for subtrees in batch[column_name])

    around_hashes = map(set.union, iter_hash_sets("around"), iter_hash_sets("local"))
    return (
        batch["page_id"],
        batch["url"],
        list(
            map(Page.text, _parse_pages(batch), around_hashes, iter_hash_sets("inside"))
        ),
    )


class Page:
    """A parsed page whose text runs are flagged as content or boilerplate based on markup alone."""

    def __init__(self, html: str):
        outline = Outline(html)
        self._runs = outline.runs
        self._elements = outline.elements
        kinds = {
            element: kind
            for element in self._elements
            if (kind := _classify_tag(element.tag, element.attributes))
        }
        boilerplate = [
            element for element, kind in kinds.items() if kind in ("chrome", "comments")
        ]
        regions = self._regions(kinds, boilerplate)
        if not regions:
            wrappers = self._wrappers(kinds)
            boilerplate = [
                element
                for element in boilerplate
                if element not in wrappers or kinds[element] == "comments"
            ]
            regions = self._regions(kinds, boilerplate)
        self._in_article = self._covered(regions)
        # Keep article headers, which contain the title, but drop page-level headers.
        headers = [element for element, kind in kinds.items() if kind == "header"]
        in_boilerplate = self._covered(
            boilerplate
            + [header for header in headers if not self._in_article[header.start]]
        )
        self._is_own = [
            (in_region or not regions) and not is_boilerplate
            for in_region, is_boilerplate in zip(self._in_article, in_boilerplate)
        ]

    def identity(self) -> bytes:
        """Return a content hash shared by duplicate pages, even if their ads, comments or whitespace differ."""
        return xxh3_64_digest(
            remove_whitespace(filter(None, compress(self._runs, self._is_own)))
        )

    def subtrees(self) -> list[bytes]:
        return list({ALL_PAGES_KEY, *(element.digest for element in self._elements)})

    def exposed(self) -> set[bytes]:
        """Return hashes of subtrees that start outside articles and contain text not removed by the markup rules."""
        cumulative_content_runs = [
            0,
            *accumulate(
                bool(run and is_content)
                for run, is_content in zip(self._runs, self._is_own)
            ),
        ]
        outside_elements = (
            element
            for element in self._elements
            if element.digest and not self._in_article[element.start]
        )
        return {
            element.digest
            for element in outside_elements
            if cumulative_content_runs[element.end]
            > cumulative_content_runs[element.start]
        }

    def text(
        self,
        around_hashes: Collection[bytes] = (),
        inside_hashes: Collection[bytes] = (),
    ) -> str:
        """Return the main text, excluding the given template subtrees around and inside articles."""
        in_template = self._covered(
            [
                element
                for element in self._elements
                if element.digest
                in (inside_hashes if self._in_article[element.start] else around_hashes)
            ]
        )
        flagged_runs = zip(self._runs, self._is_own, in_template)
        content_runs = (
            run
            for run, is_content, is_template in flagged_runs
            if run is BLOCK_BREAK or (is_content and not is_template)
        )
        blocks = (
            "".join(runs).split()
            for is_break, runs in groupby(content_runs, lambda run: run is BLOCK_BREAK)
            if not is_break
        )
        return "\n\n".join(map(" ".join, filter(None, blocks)))

    def _regions(
        self, kinds: dict[Element, str], boilerplate: list[Element]
    ) -> list[Element]:
        """Return non-empty articles outside boilerplate, falling back to ``main`` elements with the same criteria.

        Articles containing neither the page title nor half of the ``main`` text are treated as teasers for other pages.
        """
        in_boilerplate = self._covered(boilerplate)
        candidates = [
            (element, kind)
            for element, kind in kinds.items()
            if element.digest and not in_boilerplate[element.start]
        ]
        articles, mains, titles = (
            [element for element, kind in candidates if kind == landmark]
            for landmark in LANDMARKS
        )
        if not (articles and mains):
            return articles or mains
        in_article = self._covered(articles)
        in_main = self._covered(mains)
        lengths = [
            len((run or "").strip()) * (not is_boilerplate)
            for run, is_boilerplate in zip(self._runs, in_boilerplate)
        ]
        lengths = [
            length * bool(main_depth) for length, main_depth in zip(lengths, in_main)
        ]
        if (titles and in_article[titles[0].start]) or 2 * sum(
            compress(lengths, in_article)
        ) >= sum(lengths):
            return [
                article for article in articles if in_main[article.start]
            ] or articles
        return mains

    def _wrappers(self, kinds: dict[Element, str]) -> set[Element]:
        """Return ancestors of the title or first landmark that contain most of the text, such as a page-wide form."""
        offsets = [0, *accumulate(len(run or "") for run in self._runs)]
        landmarks = (
            element for element in self._elements if kinds.get(element) in LANDMARKS
        )
        wrappers, element = set(), next(landmarks, None)
        while element := element and element.parent:
            if 2 * (offsets[element.end] - offsets[element.start]) > offsets[-1]:
                wrappers.add(element)
        return wrappers

    def _covered(self, elements: list[Element]) -> list[int]:
        """Count the elements spanning each run, with an extra entry for the end of the page."""
        deltas = [0] * (len(self._runs) + 1)
        for element in elements:
            deltas[element.start] += 1
            deltas[element.end] -= 1
        return list(accumulate(deltas))


@lru_cache(maxsize=1024)
def _classify_tag(tag: str, attributes: str) -> str | None:
    """Classify a start tag as article, main, title, header, comments or chrome (other boilerplate), or return None."""
    raw_attrs = {
        name.lower(): value.strip("\"'")
        for name, value in ATTRIBUTE_PATTERN.findall(attributes)
    }
    normalized_attrs = {name: value.lower() for name, value in raw_attrs.items()}
    role = normalized_attrs.get("role")
    if (
        tag in BOILERPLATE_TAGS
        or role in BOILERPLATE_ROLES
        or "hidden" in normalized_attrs
    ):
        return "chrome"
    if "display:none" in normalized_attrs.get("style", "").replace(" ", ""):
        return "chrome"
    class_and_id = f"{raw_attrs.get('class', '')} {raw_attrs.get('id', '')}"
    names = set(
        f"{class_and_id} {CAMEL_CASE_BOUNDARY.sub('-', class_and_id)}".lower().split()
    )
    if landmark := next(
        (kind for kind in ("article", "main") if kind in (tag, role)), None
    ):
        return "chrome" if names & BOILERPLATE_NAMES else landmark
    # Avoid false positives: heading IDs are derived from their text, and code samples use spans such as "comment".
    if tag in INLINE_TAGS or re.fullmatch("h[1-6]", tag):
        return "title" if tag == "h1" else None
    tokens = {
        token
        for name in names
        if not name.startswith(DESCRIPTIVE_PREFIXES)
        for token in re.split("[-_]", name)
    }
    if tokens & BOILERPLATE_NAMES:
        return "comments" if tokens & {"comment", "comments"} else "chrome"
    return "header" if tag == "header" or "header" in tokens else None
