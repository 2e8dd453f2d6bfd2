"""Test main text extraction and site template removal on synthetic pages, many intentionally malformed."""

import time

import pytest
from hypothesis import given
from hypothesis import settings as search
from hypothesis import strategies as st

from tallylake.llm.html_extraction import Page, extract_main_text
from tallylake.operators.joins import BROADCAST_BYTES_SETTING
from tests.compare import assert_rows_equal
from tests.llm.samples import pages
from tests.tables import settings

EXPECTED_BLOCKS_BY_HTML = {
    "": [],
    "just text, 1 < 2 & 3 > 2": ["just text, 1 < 2 & 3 > 2"],
    "<p>a &amp;lt; &#233;&#x1F6D2; &copy\n\t b<br>c<i>d</i> </p>": [
        "a &lt; é🛒 © b cd"
    ],
    '<title>T</title><script>x="</p>";if(a<b){}</script><STYLE>p{}</STYLE><!-- <p>no</p> --><p>yes': [
        "yes"
    ],
    '<p title="a > b" data-x=\'"\'>one<p><b>two<br><p>three</b></p></div></p>four': [
        "one",
        "two",
        "three",
        "four",
    ],
    "<ul><li>one<li>two<ul><li>three</ul></ul><table><tr><td>a<td>b<tr><td>c": [
        "one",
        "two",
        "three",
        "a",
        "b",
        "c",
    ],
    "<p>kept</p><script>never closed <p>lost": ["kept"],
    '<p>kept</p><a href="cut': ["kept"],
    "<header>Site</header><nav>Menu</nav><p>Text</p><aside>Side</aside><form>Go</form><footer>End": [
        "Text"
    ],
    "<div>outside</div><article><header><h1>Title</h1></header><p>Text<footer>Tags</article>after": [
        "Title",
        "Text",
    ],
    '<article>one<div class="ad slot">Buy</div>two<p hidden>no<p style="display: none">no</article>': [
        "one",
        "two",
    ],
    "<article>one</article>between<article>two</article>": ["one", "two"],
    '<main><p>Post</p><section id="comments"><article>A reply that is much longer</article></section></main>': [
        "Post"
    ],
    '<div>Post</div><div class="comment-list"><article>A reply that is much longer</article></div>': [
        "Post"
    ],
    '<form><nav>Menu</nav><div class="sidebar-layout"><h1>Title</h1><p>All text</div></form>': [
        "Title",
        "All text",
    ],
    '<div class="has-sidebar"><h2 id="related-work">Work</h2><span class="comment"># note</span>': [
        "Work",
        "# note",
    ],
    '<p>An <svg><path d="M0"/><text>icon</text></svg>inline <button>Go</button>image': [
        "An inline image"
    ],
    '<div role="navigation">Menu</div><div class="cookie-notice">OK</div><div role=main>Text</div>': [
        "Text"
    ],
    "<main><h1>Title</h1><p>Story</main><article>A teaser that is much longer</article>": [
        "Title",
        "Story",
    ],
    "<main><h1>Title</h1><p>The story<article>Inset</article></main>": [
        "Title",
        "The story",
        "Inset",
    ],
    "<main>Long directions<article><h1>Title</h1></article></main><article>Teaser</article>": [
        "Title"
    ],
    "<main>Back<nav>A very long menu</nav><article>The story</article></main>": [
        "The story"
    ],
    '<p>Text<div class="commentList">Nice</div><div ID="sideBar">Side</div><div class=cookieBanner>OK': [
        "Text"
    ],
    '<article><h1>Title</h1><div class="tag-social category-ads hasSidebar">Text</div></article>': [
        "Title",
        "Text",
    ],
    "<p>one</p><script>a</scripts>b</script defer><p>two": ["one", "two"],
    "<p>one</p><svg><title/></svg><p>two": ["one", "two"],
}
HTML_FRAGMENTS = '< > </ /> <p> </p> <b> </b> <li> <svg> </svg> <article> <nav> </nav> = " x &'.split()


@pytest.mark.parametrize("html", EXPECTED_BLOCKS_BY_HTML)
def test_extracts_text_from_single_page(html):
    assert Page(html).text() == "\n\n".join(EXPECTED_BLOCKS_BY_HTML[html])


@search(max_examples=300, deadline=None, database=None, derandomize=True)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_arbitrary_markup_yields_trimmed_blocks(fragments):
    text = Page(" ".join(fragments)).text()
    assert not text or all(
        block and block == " ".join(block.split()) for block in text.split("\n\n")
    )


@pytest.mark.parametrize(
    "unit", ["<div>", "<b>x", "</p>", "<a b='", "<!--", "<", "<script ", "<i><div></i>"]
)
def test_pathological_markup_parses_in_linear_time(unit):
    start = time.process_time()
    Page(unit * 30_000).text()
    assert time.process_time() - start < 5


def build_non_semantic_page(page_number: int, content: str = "Story") -> str:
    """Build a page whose boilerplate cannot be identified by tag or class name."""
    return (
        f'<div><a class="item{page_number}">Home</a> <a>News</a></div>'
        f"<div><p>{content} {page_number}</p><div>Tell a <b>friend</b></div></div><p>Imprint</p>"
    )


@pytest.mark.parametrize("broadcast_bytes", ["0", "100000"])
def test_removes_boilerplate_only_on_hosts_where_it_repeats(
    spark, hot_keys, broadcast_bytes
):
    full_text = "Home News\n\nStory 0\n\nTell a friend\n\nImprint"
    cases = [
        (f"HTTPS://user@Big.example:80/{n}", build_non_semantic_page(n), f"Story {n}")
        for n in range(40)
    ]
    cases += [
        (
            "//big.example",
            build_non_semantic_page(1, "x" * 3_000_000),
            "x" * 3_000_000 + " 1",
        )
    ]
    cases += [
        ("http://small.example/", build_non_semantic_page(0), full_text),
        (None, build_non_semantic_page(0), full_text),
        ("no url", None, ""),
    ]
    duplicate_html = "<p>Copied{}</p><div class=ad>{}</div>"
    cases += [
        ("http://mirror.example/", duplicate_html.format(" " * n, n), "Copied")
        for n in range(12)
    ]
    for n in range(12):
        main_text = f"Post {n}" + "\n\nA saying" * (n % 2)
        article = (
            f"<article><p>{main_text.replace(chr(10), '<p>')}<p>Join our club</article>"
        )
        cases.append(("http://blog.example/", article, main_text))
    rows = [*enumerate(cases), (0, cases[0])]
    with settings(spark, {BROADCAST_BYTES_SETTING: broadcast_bytes}):
        result_df = extract_main_text(
            pages(spark, [(page_id, url, html) for page_id, (url, html, _) in rows])
        )
    assert_rows_equal(
        result_df, [(page_id, url, text, len(text)) for page_id, (url, _, text) in rows]
    )


@pytest.mark.parametrize("broadcast_bytes", ["0", "100000"])
def test_removes_templates_of_four_equally_sized_sections(
    spark, hot_keys, broadcast_bytes
):
    def build_case(url: str, section: int, *paragraphs: str) -> tuple[str, str, str]:
        return (
            url,
            f"<div>Menu {section}</div><p>{'<p>'.join(paragraphs)}<div>Imprint {section}</div>",
            "\n\n".join(paragraphs),
        )

    cases = [
        build_case(f"http://folders.example/part{n % 4}/{n}", n % 4, f"Story {n}")
        for n in range(48)
    ]
    cases += [
        build_case(f"http://flat.example/{n}", n % 4, f"Story {n}", f"Saying {n % 20}")
        for n in range(400)
    ]
    cases += [
        build_case(f"http://flat.example/drafts/{n}", 0, f"Draft {n}", "The same start")
        for n in range(3)
    ]
    cases += [build_case("http://folders.example/part0/quote", 0, "Imprint 1")]
    cases += [
        ("http://flat.example/quote", "<article><div>Menu 0</div></article>", "Menu 0")
    ]
    cases += [("http://other.example/part0/", "<div>Menu 0</div>", "Menu 0")]
    rows = [*enumerate(cases), (0, cases[0])]
    with settings(spark, {BROADCAST_BYTES_SETTING: broadcast_bytes}):
        result_df = extract_main_text(
            pages(spark, [(page_id, url, html) for page_id, (url, html, _) in rows])
        )
    assert_rows_equal(
        result_df, [(page_id, url, text, len(text)) for page_id, (url, _, text) in rows]
    )


def test_empty_input_returns_no_rows(spark):
    assert_rows_equal(extract_main_text(pages(spark, [])), [])
