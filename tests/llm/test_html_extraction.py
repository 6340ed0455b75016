import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparison import get_final_plan
from tests.llm.samples import collect_sorted_by_id, table, with_conflicting_columns
from transferlens.llm import queries
from transferlens.llm.corpus import read_corpus_table
from transferlens.llm.html_extraction import extract_main_text, main_text

# All pages in this file are synthetic test data.
PARAGRAPHS = [
    f"Paragraph {n} tells, at some length, how the river rose; nobody was hurt. Repairs begin soon."
    for n in range(6)
]
BODY = "".join(f"<p>{paragraph}</p>" for paragraph in PARAGRAPHS)
LINKS = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">Another story, number {n}</a>' for n in range(12))
    + "</ul>"
)
READER_COMMENT = (
    "<p>I was there, too; what a night it was, honestly. Never again, I hope!</p>"
)
HTML_FRAGMENTS = {
    "story": f"<h1>Title</h1>{BODY}",
    "body": BODY,
    "links": LINKS,
    "remark": READER_COMMENT,
    "comments": f"<div><b>A reader</b>{READER_COMMENT}</div>" * 12,
    "teasers": f"<article><h3><a href=/next>Another story</a></h3>{READER_COMMENT}</article>"
    * 3,
}


def test_extracts_article_from_every_page_in_table(spark, small_data):
    pages = collect_sorted_by_id(
        read_corpus_table(spark, small_data, "pages"), "page_id"
    )
    for page, row in zip(
        pages,
        collect_sorted_by_id(queries.page_texts(spark, small_data), "page_id"),
        strict=True,
    ):
        article = re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
            for block in re.split("</?(?:p|h1)>", article)
        )
        text = "\n\n".join(filter(None, blocks))
        assert tuple(row) == (page.page_id, page.url, text, len(text))


def test_density_ratios_find_article_without_semantic_markup():
    page = f"""<body><div class=a><div>Daily Example</div>{LINKS}</div>
        <div class=b><h1>Flood</h1><div class=c>{BODY}<h2>Costs</h2><ul><li>Roads<li>Bridges</ul>{LINKS}</div></div>
        <div class=d><div><p>Buy boots, now at half price!</p></div></div>
        <div class=e><p>All rights reserved.</p></div>"""
    assert main_text(page).split("\n\n") == [
        "Flood",
        *PARAGRAPHS,
        "Costs",
        "Roads",
        "Bridges",
    ]


def test_removes_unmarked_comments_longer_than_article():
    comments = (
        "<div><b>A reader</b><p>I was there, too; what a night it was, honestly. Never again, I hope!</div>"
        * 12
    )
    assert main_text(
        f"<div><h1>Flood</h1>{BODY}</div><section>{comments}</section>"
    ).split("\n\n") == ["Flood", *PARAGRAPHS]


def test_removes_marked_boilerplate_longer_than_article():
    page = f"""<header><h1>Site</h1>{BODY}</header><div id=cookieBanner>{BODY}</div><nav>{LINKS}</nav>
        <div class="page has-sidebar"><main><article><header><h1><a href=/>Title</a></h1></header><p>Short.
        <div class=ad-slot>{BODY}</div><form><label>Your name, please.</label></form><p>End
        <section class=comments><article>{BODY}</article></section></article></main>
        <aside>{BODY}</aside></div><footer>{BODY}</footer>"""
    assert main_text(page) == "Title\n\nShort.\n\nEnd"


@pytest.mark.parametrize(
    "layout",
    [
        '<article class="post tag-social category-ads"><h2>Title</h2>{}</article><footer>Imprint.</footer>',
        '<div class="layout has-sidebar"><div><h2>Title</h2>{}</div><div class=sidebar><p>Side, text.</div></div>',
        '<div class="sidebar-left"><div><h1>Title</h1>{}</div><div class=sidebar><p>Side, text.</div></div>',
        "<div><div class=entry-header><h1>Title</h1></div><div>{}</div><div id=respond><p>Leave a note.</div></div>",
        "<header><h1>Site</h1></header><main><header><h1>Title</h1></header>{}</main>",
        "<main><header><h1>Site</h1></header><article><h2>Title</h2>{}</article></main>",
        "<article><h1>Title <span class=advert>Buy boots!</span></h1>{}<ins class=adsbygoogle>Sale</ins></article>",
        "<article><h1>Title</h1>{}<ol class=commentlist><li><p>Nice post, thanks; I liked it.</ol></article>",
        "<cookie-banner>We use cookies.</cookie-banner><h1>Ti<x-em>t</x-em>le</h1>{}<app-footer><p>Bye.</app-footer>",
    ],
)
def test_extracts_only_title_and_paragraphs_from_common_layouts(layout):
    assert main_text(layout.format(BODY)).split("\n\n") == ["Title", *PARAGRAPHS]


@pytest.mark.parametrize(
    "layout",
    [
        "<main><article>{story}</article><div>{remark}</div></main>",
        "<main><article>{story}</article>{teasers}</main>",
        "<main><article>{story}</article><section>{comments}</section></main>",
        "<main>{story}{teasers}</main>",
        "<div>{story}{teasers}</div>",
        "<article>{story}<section>{teasers}</section></article>",
        "<article>{story}<section><h2>12 Comments</h2>{comments}</section></article>",
        "<article>{story}<h3>Kommentare (12)</h3>{comments}</article>",
        "<article>{story}<div><h3>Elsewhere</h3>{links}</div></article>",
        "<article>{story}<div aria-label=Advertisement>{remark}</div></article>",
        "<table><tr><td>{links}<td>{story}<td>{remark}<tr><td colspan=3>Made by hand, with care.</table>",
        "<div>{links}</div><div>{story}</div><div>{remark}</div>",
        "<div>{remark}</div><div role=main><h2>Title</h2>{body}</div><div>{remark}</div>",
        "<div><h1>Site</h1>{links}</div><div><h2>Title</h2>{body}</div>",
        "<div><h1><a href=/>Site</a></h1>{links}</div><div>{story}</div><div>{comments}</div>",
        "<div><p>We use cookies, as everyone does.</div>{story}<div><p>&copy; 2020 Example.</div>",
    ],
)
def test_removes_adjacent_boilerplate_without_class_hints(layout):
    assert main_text(layout.format(**HTML_FRAGMENTS)).split("\n\n") == [
        "Title",
        *PARAGRAPHS,
    ]


@pytest.mark.parametrize(
    "layout",
    [
        "<div class=content-sidebar-wrap><article><h2>Title</h2>{body}</article><div class=sidebar>{links}</div></div>",
        '<article class="post comments-open">{story}</article><div id=comments>{comments}</div>',
        "<main><h1>Title</h1><article>{body}</article></main>",
        "<div><h1>Title</h1></div><div><article>{body}</article></div>",
        "<article><h1>Title</h1></article><div>{body}</div>",
        "<article><h1>Title</h1><article>{body}</article></article>",
        "<article><div><h1>Title</h1>{links}</div>{body}</article>",
        '<article aria-label="How to share cookies"><h2>Title</h2>{body}</article>',
    ],
)
def test_keeps_title_and_article_despite_misleading_markup(layout):
    assert main_text(layout.format(**HTML_FRAGMENTS)).split("\n\n") == [
        "Title",
        *PARAGRAPHS,
    ]


@pytest.mark.parametrize(
    "layout",
    [
        "<article>{story}{box}</article>",
        "<main>{box}{story}</main>",
        "<article><h1>Title</h1><div class=a>{body}</div>{box}</article>",
        "<article><h1>Title</h1><div><div class=a>{body}{box}</div></div></article>",
    ],
)
@pytest.mark.parametrize(
    "box",
    [
        "<div class=x><p>This site stores small files.</p></div>",
        "<div>Tell your friends about this</div>",
        "<div><h3><a href=/next>Another story</a></h3><p>Boots are back in town</p></div>",
    ],
)
def test_density_ratios_reject_unmarked_boilerplate_inside_article(layout, box):
    assert main_text(layout.format(box=box, **HTML_FRAGMENTS)).split("\n\n") == [
        "Title",
        *PARAGRAPHS,
    ]


@pytest.mark.parametrize(
    "layout",
    [
        "{body}<div><h2>End</h2></div>",
        "{body}<div><pre>End</pre></div>",
        "{body}<div><table><tr><td><div>End</div></table></div>",
        "{body}<div><blockquote><p>End</p></blockquote></div>",
        "{body}<section><p>End</p></section>",
        "<div><div>{body}</div><p>End</p></div>",
        "<div id=block-1>{body}</div><div id=block-2><p>End</p></div>",
    ],
)
def test_keeps_short_wrapped_blocks_inside_article(layout):
    page = f"<article><div><h1>Title</h1></div><div class=lead>{PARAGRAPHS[0]}</div>{layout.format(**HTML_FRAGMENTS)}</article>"
    assert main_text(page).split("\n\n") == ["Title", PARAGRAPHS[0], *PARAGRAPHS, "End"]


def test_keeps_article_text_that_mentions_comments_and_copyright():
    content_blocks = [
        "Comments",
        "A comment starts with a hash sign.",
        "All rights reserved.",
    ]
    page = "<div><h1>Title</h1>{}<h2>{}</h2><p>{}<p>{}</div>".format(
        BODY, *content_blocks
    )
    assert main_text(page).split("\n\n") == ["Title", *PARAGRAPHS, *content_blocks]


def test_keeps_article_text_after_related_stories_section():
    page = f"<article><h1>Title</h1>{BODY}<h3>Related stories</h3><div>{READER_COMMENT}</div>{BODY}<ul><li>End</ul></article>"
    assert main_text(page).split("\n\n") == ["Title", *PARAGRAPHS, *PARAGRAPHS, "End"]


@pytest.mark.parametrize("posts", [2, 12])
def test_keeps_all_posts_of_similar_length(posts):
    page = "<main><h1>Title</h1>" + f"<article>{BODY}</article>" * posts
    assert main_text(page).split("\n\n") == ["Title", *PARAGRAPHS * posts]


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (
            "<p>a &amp;lt; b&nbsp;&#x1F600; &copy 1 < 2\n\t c</p>",
            "a &lt; b 😀 © 1 < 2 c",
        ),
        (
            "<P>un<b>brok</B>en<br>line <a href=x>link</a><P title='a>b'>next",
            "unbroken line link\n\nnext",
        ),
        (
            '<title>No</title><script>"</p><p>no"</script><style>p{}</style><p>Yes<!-- <p>no -->.',
            "Yes.",
        ),
        (
            "<p>Shown<span hidden>no</span><button>no</button>.<div style='display: none'><p>no</div>",
            "Shown.",
        ),
        (
            "<article><table><tr><td>one<td>two<tr><td>three</table></div></span>four",
            "one\n\ntwo\n\nthree\n\nfour",
        ),
        (f"<form><div>{BODY}</div></form>", "\n\n".join(PARAGRAPHS)),
        ("just text", "just text"),
        ("<p>cut <a href='x", "cut"),
        (f"<nav>{LINKS}</nav><article></article><footer>Imprint.</footer>", ""),
    ],
)
def test_extracted_text_matches_browser_rendering(page, text):
    assert main_text(page) == text


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.sampled_from(
            [
                *"<>/='\" &#;x9",
                "<p>",
                "</p>",
                "<div hidden>",
                "</div>",
                "<li>",
                "<!--",
                "<svg>",
                "<script>",
                "<h1>",
            ]
        )
    )
)
def test_malformed_html_yields_whitespace_normalized_blocks(fragments):
    text = main_text("".join(fragments))
    assert not text or all(
        block == " ".join(block.split()) != "" for block in text.split("\n\n")
    )


def test_handles_edge_case_long_nested_and_duplicate_pages(spark):
    expected = {
        None: "",
        "": "",
        "<article>" + BODY * 5000: "\n\n".join(PARAGRAPHS * 5000),
        "<div>" * 50_000 + "Deep 😀.": "Deep 😀.",
        "<p>Stop.<!--" + "<a '" * 100_000: "Stop.",
        "&#" + "9" * 5000 + ";": "�",
    }
    pages_df = with_conflicting_columns(
        table(spark, list(enumerate([*expected, ""])), "page_id long, html string"),
        "text n_chars",
    )
    extracted_df = extract_main_text(pages_df)
    rows = collect_sorted_by_id(extracted_df, "page_id")
    assert [(row.text, row.n_chars, row.extra) for row in rows] == [
        (text, len(text), "mine") for text in [*expected.values(), ""]
    ]
    assert "Exchange" not in get_final_plan(extracted_df)
    assert extract_main_text(pages_df.limit(0)).collect() == []
