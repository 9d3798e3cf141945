"""Test HTML parsing, template inference and text extraction. All pages and hosts are synthetic."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.samples import generate_text, make_df, sort_rows
from wattloom.llm.markup import parse_page
from wattloom.llm.page_layout import PageLayout
from wattloom.llm.templates import (
    find_class_arrangements,
    infer_templates,
    extract_main_text,
)

SCHEMA = "page_id long, url string, html string"


def make_article_lines(seed: int) -> list[str]:
    return generate_text(seed, 12 * (3 + seed % 5)).split("\n")


def to_html_paragraphs(lines: list[str]) -> str:
    return "".join(f"<p>{line}</p>" for line in lines)


def make_non_semantic_page(seed: int, lines: list[str]) -> str:
    """Build a page with an article, long boilerplate and a varying ad, without semantic markup."""
    return (
        f"<div class=q>{to_html_paragraphs(generate_text(0, 400, 'south').splitlines())}</div>"
        f"<div class=w><div class=e>{generate_text(seed, 10, 'east')}</div>"
        f"<div class=r><h1>Title {seed}</h1>{to_html_paragraphs(lines)}<p class=t>Tell a friend</p></div>"
        "</div><div class=y>Since 1999</div>"
    )


@pytest.mark.parametrize(
    "html, blocks",
    [
        ("<p>a <b>b</b>c\n\td<p>e<br>f", ["a bc d", "e", "f"]),
        (
            "<p>&lt;i&gt; &amp;amp; &#x41;&#66;&nbsp;&copy; 1 < 2",
            ["<i> &amp; AB © 1 < 2"],
        ),
        (
            '<script>var t="</p><p>x";</SCRIPT ><style>p{}</style>a<!-- <p>b -->c',
            ["ac"],
        ),
        (
            "<title>t</title><a title='x > y' href=z>link</a><button>no</button>",
            ["link"],
        ),
        (
            "<ul><li>a<li>b</ul><table><tr><td>c<td>d</table></div>e",
            ["a", "b", "c", "d", "e"],
        ),
        ("<svg/><p>a<svg><svg></svg>no</svg>b<!-->c<!-- unclosed", ["abc"]),
        ("&#" + "9" * 5_000 + ";", ["\ufffd"]),
    ],
)
def test_parses_html_into_text_blocks(html, blocks):
    assert [block.text for block in parse_page(html).blocks] == blocks


FRAGMENTS = '<div> </div> <p> </p> <li> <td> <article> <nav> <h1> <header> <a href=x> < > " = x y &'


@given(st.lists(st.sampled_from(FRAGMENTS.split()), max_size=40))
@settings(deadline=None, max_examples=300)
def test_malformed_html_produces_balanced_tokens(fragments):
    layout = PageLayout("".join(fragments))
    start_tokens, stack = layout.prose_by_token(), []
    for token in layout.tokens():
        if token in start_tokens:
            stack.append(token)
        elif token < 0:
            assert stack.pop() == ~token
    assert stack == []
    assert "\n\n" not in layout.main_text({})


def test_removes_marked_boilerplate_without_template():
    html = f"""<body class="has-sidebar"><header><h1>Site</h1></header><form>
        <div id=mainMenu>Home</div><div class="cookie-notice">Accept</div>
        <main><article><header><h1>Title</h1>By someone</header>
        <p>One <a href=x>link</a><span class=ad>Buy</span>.<aside>Quote</aside><ul><li>Item</ul>
        <p hidden>Secret</p><form>Search</form><section class=comments><article>{generate_text(1, 900)}
        </article></section><footer>Tags</footer></article>
        <div>{generate_text(2, 900)}</div></main></form>"""
    assert PageLayout(html).main_text({}) == "Title\nOne link.\nItem"
    assert PageLayout("<nav>Home</nav><footer>Bye</footer>").main_text({}) == ""


def test_prefers_article_with_sibling_headline_over_teasers():
    teasers = "<article><h2>More</h2><p>A teaser</p></article>" * 3
    html = f"<div><h1>Title</h1><div>{to_html_paragraphs(make_article_lines(4))}</div></div><div>{teasers}</div>"
    assert PageLayout(html).main_text({}).split("\n") == [
        "Title",
        *make_article_lines(4),
    ]


def test_removes_unmarked_link_lists_and_comments():
    links = "<ul><li><a href=a>Next story</a><li><a href=b>Last story</a></ul>"
    comments = "".join(
        f"<div class=z><b>Name</b><p>{generate_text(n, 60)}</div>" for n in range(4)
    )
    html = f"""<title>Title - Site</title><header><h1>Site</h1></header><div class=k>
        <header><h1>Title</h1></header>{to_html_paragraphs(make_article_lines(0))}{links}</div><div>{comments}</div>"""
    assert PageLayout(html).main_text({}).split("\n") == [
        "Title",
        *make_article_lines(0),
    ]


def test_keeps_opening_paragraph_outside_body_container():
    opening, *rest = make_article_lines(4)
    html = f"<table><tr><td>Hi<td><p>{opening}</p><div>{to_html_paragraphs(rest)}</div></table>"
    assert PageLayout(html).main_text({}).split("\n") == make_article_lines(4)


def test_classes_must_be_ordered_and_nested():
    class_by_token = {1: "outer", 2: "outer", 3: "outer", 4: "inner", 5: "inner"}

    def get_parents(*sequence):
        return {
            class_id: parent
            for class_id, _, parent in find_class_arrangements(sequence, class_by_token)
        }

    assert get_parents(1, 4, 9, 5, 4, 5, 2, 3) == {"outer": None, "inner": "outer"}
    assert (
        get_parents(1, 4, 2, 5, 3)
        == get_parents(1, 4, 5, 5, 4, 2, 3)
        == {"outer": None}
    )


@pytest.mark.parametrize("session", ["spark", "cramped_spark"])
def test_template_extracts_articles_without_semantic_markup(request, session):
    articles = {n: make_article_lines(n) for n in range(1, 20)} | {
        n: make_article_lines(50) for n in range(20, 36)
    }
    articles |= {
        36: ["Short."],
        37: ["A common line", *make_article_lines(1)],
        38: ["A common line", "x"],
    }
    base_url = "https://WWW.one.test:8/"
    rows = [
        (n, f"{base_url}{n}", make_non_semantic_page(n, lines))
        for n, lines in articles.items()
    ]
    pages_df = make_df(request.getfixturevalue(session), rows, SCHEMA)
    expected = {n: "\n".join([f"Title {n}", *lines]) for n, lines in articles.items()}

    templates_df = infer_templates(pages_df)
    class_by_parent = {row.parent_id: row for row in templates_df.collect()}
    assert {row.host for row in class_by_parent.values()} == {"one.test"}
    assert (
        len(class_by_parent) == 2
        and len(class_by_parent[class_by_parent[None].class_id].tokens) == 2
    )
    assert (
        dict(
            extract_main_text(pages_df, templates_df)
            .select("page_id", "text")
            .collect()
        )
        == expected
    )
    assert PageLayout(rows[0][2]).main_text({}) != expected[1]


def test_returns_one_row_per_edge_case_page(spark):
    lines = make_article_lines(1)
    long_lines = generate_text(2, 150_000).split("\n")
    duplicate_html = f"<nav>Home</nav><article>{to_html_paragraphs(lines)}</article>"
    cases = [
        (n, f"http://copies.test/{n}", duplicate_html, "\n".join(lines))
        for n in (1, 1, 2, 3, 4, 5)
    ]
    cases += [
        (6, "http://a.test", None, ""),
        (7, "http://a.test", "", ""),
        (None, None, "😀", "😀"),
    ]
    cases += [(8, "no url", to_html_paragraphs(long_lines), "\n".join(long_lines))]
    cases += [(9, "http://deep.test", "<div><b>" * 20_000 + "bottom", "bottom")]
    result_df = extract_main_text(make_df(spark, [case[:3] for case in cases], SCHEMA))
    assert sort_rows(result_df.collect()) == sort_rows(
        (n, url, text, len(text)) for n, url, _, text in cases
    )


def test_empty_input_returns_no_rows(spark):
    assert extract_main_text(make_df(spark, [], SCHEMA)).collect() == []
