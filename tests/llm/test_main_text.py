"""Test main-text extraction on synthetic sites, with and without semantic markup."""

import html
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import collect_by_key, create_df
from tests.llm.samples import generate_text, with_conflicting_columns
from tillhouse.llm import main_text, queries
from tillhouse.llm.corpus import read
from tillhouse.llm.html_blocks import parse_blocks
from tillhouse.llm.page_stream import PageStream, count_pages, page_digest

PAGES_SCHEMA = "page_id bigint, url string, html string"
TAGS = "p h1 h2 div li td tr a b form nav article main script button body br".split()
HTML_FRAGMENTS = [
    *(f"<{slash}{tag}>" for tag in TAGS for slash in ("", "/")),
    *(
        "word ",
        " two words",
        "<",
        "&",
        "<![",
        "<!--",
        "\0",
        "<i hidden>",
        "<p class=ad>",
    ),
    "&#" + "9" * 5000,
    "&#xD800;",
]


def article(number: int) -> list[str]:
    return [
        generate_text((number, part), count)
        for part, count in enumerate((5, 40, 1, 60))
    ]


def plain_page(number: int, blocks: list[str] | None = None, offers: int = 3) -> str:
    """Build a page whose boilerplate can only be detected by repetition across pages."""
    paragraphs = "".join(f"<p>{block}" for block in blocks or article(number))
    menu = "".join(f"<li>{word}" for word in ("Home", "News", "Sport"))
    offer = generate_text(("offer", number % offers), 15)
    return f"""<div class=x><ul>{menu}</ul></div><div class=y>{offer}</div>
        <div class=z>{paragraphs}<p>{generate_text("plea", 12)}</div>
        <div class=w>{generate_text("imprint", 20)} {number}</div>"""


def extract_texts_locally(*pages: str) -> list[str]:
    stream = PageStream("example", pages)
    return [text for text, _ in stream.main_texts(*stream.intervals()[:2])]


def extract_texts_with_spark(spark, pages: list[str], **options) -> list[str]:
    pages_df = create_df(
        spark,
        [(n, "http://a.example", page) for n, page in enumerate(pages)],
        PAGES_SCHEMA,
    )
    return [
        row.text
        for row in sorted(main_text.extract_main_text(pages_df, **options).collect())
    ]


@settings(deadline=None, database=None)
@given(
    st.lists(st.lists(st.integers(0, 2), max_size=12), max_size=6), st.integers(1, 6)
)
def test_suffix_array_counts_pages_per_substring(pages, length):
    expected = Counter(
        substring
        for page in pages
        for substring in {
            tuple(page[n : n + length]) for n in range(len(page) - length + 1)
        }
    )
    tokens = np.array([token for page in pages for token in page], np.uint64)
    page_indices = np.repeat(np.arange(len(pages)), list(map(len, pages)))
    starts, counts = count_pages(tokens, page_indices, length)
    actual = [
        (tuple(tokens[start : start + length]), n) for start, n in zip(starts, counts)
    ]
    assert actual == sorted(expected.items())


def test_removes_menus_rotating_offers_and_notices_by_repetition_alone():
    assert extract_texts_locally(*map(plain_page, range(8))) == [
        "\n".join(article(n)) for n in range(8)
    ]
    assert "Home" in extract_texts_locally(plain_page(0))[0]


def test_removes_long_unmarked_comments_and_returns_empty_text_without_article():
    def build_page(number: int) -> str:
        title, *paragraphs = article(number)
        comments = "".join(
            f"<div class=c><p>{generate_text((number, n, 'c'), 50)}</div>"
            for n in range(5)
        )
        body = "<p>Advertisement<p>".join(paragraphs)
        article_html = f"<div class='a no-sidebar'><h1>{title}</h1><p>{body}</div>"
        return f"<div class=t>{generate_text('top', 9)}</div>" + (number > 0) * (
            article_html + comments * (number > 1)
        )

    texts = extract_texts_locally(
        *(
            build_page(n).replace(" no-sidebar", "") if n > 1 else build_page(n)
            for n in range(9)
        )
    )
    assert texts[0] == "" and texts[2:] == ["\n".join(article(n)) for n in range(2, 9)]
    assert texts[1].startswith("\n".join(article(1)[:2]))


def test_preserves_quotations_and_duplicate_articles_on_every_page():
    articles = [
        article(n) + [generate_text("quotation", 30)] * (n < 3)
        for n in (0, 0, 1, 2, 3, 4, 5, 6, 7)
    ]
    pages = [plain_page(number, blocks) for number, blocks in enumerate(articles)]
    assert extract_texts_locally(*pages) == list(map("\n".join, articles))
    same_article_pages = [
        f"<nav>{number}</nav><article><p>{generate_text('story', 50)}</article>"
        for number in range(9)
    ]
    assert (
        extract_texts_locally(*same_article_pages) == [generate_text("story", 50)] * 9
    )


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<p> a\n <b>b</b>c&amp;d&#233;&nbsp;e<br>f<p>g", "a bc&dé e\nf\ng"),
        (
            '<title>t</title><style>p{}</style><script>x="</p>"</script><!-- c --><p>a',
            "a",
        ),
        ("<p>a<span hidden>x</span>b<button><div>x</div></button>c", "abc"),
        (
            """<header><h1>Site</h1></header><main><article><header><h1>Title</h1></header>
            <p>Body <a href=#>link</a><div class='ad-slot'>Buy</div><ul><li>one<li>two</ul>
            <form>Sign up</form><section id=comments><article>First!</article></section>
            <footer>Tags</footer></article><p>Next</main><aside>More</aside>""",
            "Title\nBody link\none\ntwo",
        ),
        ("<form><h1>Title</h1><p>All is in a form.</form>", "Title\nAll is in a form."),
        (
            "<a href=#>Home</a><div class=a><h1>T</h1><p>A story.</div><div><p>Reply",
            "T\nA story.",
        ),
        ("</div><![broken]><p>a < b <i>c</u>", "a < b c"),
        ("<div>" * 5000 + "deep", "deep"),
        ("<p>AT&T<i hidden>" + "<a " * 100_000, "AT&T"),
    ],
    ids=[
        "blocks",
        "unread",
        "hidden",
        "declared",
        "form",
        "headline",
        "broken",
        "nested",
        "cut off",
    ],
)
def test_extracts_single_page_using_markup(page, text):
    assert extract_texts_locally(page) == [text]


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.lists(
        st.lists(st.sampled_from(HTML_FRAGMENTS), max_size=25).map("".join),
        min_size=1,
        max_size=7,
    )
)
def test_malformed_html_yields_trimmed_blocks(pages):
    for text in filter(None, extract_texts_locally(*pages)):
        assert all(block == " ".join(block.split()) != "" for block in text.split("\n"))


def test_detects_boilerplate_across_shards_of_skewed_host_with_dirty_rows(spark):
    long_text = generate_text("long", 100_000)
    url = "https://user@Hot.example:80/"
    rows = [
        (n, url, plain_page(n, offers=60), "\n".join(article(n))) for n in range(120)
    ]
    rows += [
        (n, url, plain_page(7, offers=60), "\n".join(article(7)))
        for n in range(120, 125)
    ]
    rows += [
        rows[0],
        (200, None, None, ""),
        (201, "no url", "", ""),
        (None, None, "😀", "😀"),
    ]
    rows += [(202, "http://long.example", f"<p>{long_text}", long_text)]
    pages_df = with_conflicting_columns(
        create_df(spark, [row[:3] for row in rows], PAGES_SCHEMA)
    )
    actual = (
        main_text.extract_main_text(pages_df, shard_pages=15)
        .drop("n_repeated_chars")
        .collect()
    )
    assert Counter(map(tuple, actual)) == Counter(
        (*row[:2], row[3], len(row[3])) for row in rows
    )


def test_classifies_rare_slot_using_host_wide_counts(spark):
    # Fewer than half of the quotations are duplicates, but more than half of the offers are.
    quotes = [generate_text(("quote", n // 2 if n < 8 else n), 30) for n in range(20)]
    offers = [generate_text(("deal", n // 2 if n < 12 else n), 30) for n in range(20)]
    extras = [f"<blockquote>{text}" for text in quotes] + [
        f"<center>{text}" for text in offers
    ]
    pages = [plain_page(n) + extra for n, extra in enumerate(extras)]
    expected_extras = (
        [[text] for text in quotes] + [[]] * 12 + [[text] for text in offers[12:]]
    )
    expected = [
        "\n".join(article(n) + extra_blocks)
        for n, extra_blocks in enumerate(expected_extras)
    ]
    assert extract_texts_locally(*pages) == expected
    assert extract_texts_with_spark(spark, pages, shard_pages=3) == expected


@pytest.mark.parametrize(("copies", "shard_pages"), [(1, 256), (500, 256), (20, 1)])
def test_output_is_independent_of_duplicates_and_shard_size(spark, copies, shard_pages):
    versions = [article(0), [*article(0), generate_text("update", 30)]] * copies
    pages = ["<article><p>" + "<p>".join(blocks) for blocks in versions]
    assert extract_texts_with_spark(spark, pages, shard_pages=shard_pages) == list(
        map("\n".join, versions)
    )


def test_removes_site_wide_boilerplate_from_shard_where_it_is_rare(spark):
    def generate_shard_pages(
        shard: int, count: int, suffix: str
    ) -> list[tuple[str, str]]:
        texts = (generate_text((n, suffix), 30) for n in range(200))
        pages = ((f"<article><p>{text}<p>{suffix}", text) for text in texts)
        return [row for row in pages if page_digest(parse_blocks(row[0])) % 2 == shard][
            :count
        ]

    boilerplate = generate_text("plea", 12)
    pages, texts = zip(
        *generate_shard_pages(0, 23, boilerplate),
        *generate_shard_pages(1, 1, boilerplate),
        *generate_shard_pages(1, 16, ""),
    )
    assert (
        extract_texts_with_spark(spark, pages, shard_pages=20)
        == extract_texts_locally(*pages)
        == list(texts)
    )


def test_extracts_articles_from_corpus_pages(spark, medium_dir):
    def get_expected_text(page: str) -> str:
        article_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1].replace(
            "<b>", ""
        )
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]*>", article_html)
        )
        return "\n".join(filter(None, blocks))

    pages = collect_by_key(read(spark, medium_dir, "pages"), "page_id", "html")
    texts = collect_by_key(
        queries.page_main_texts(spark, medium_dir), "page_id", "text"
    )
    assert texts == {
        page_id: get_expected_text(page) for page_id, page in pages.items()
    }
