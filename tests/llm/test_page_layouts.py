"""Test article extraction on common page layouts. All pages, hosts and comments are synthetic."""

import random

import pytest

from tests.llm.samples import generate_text, make_df
from wattloom.llm.page_layout import PageLayout
from wattloom.llm.templates import extract_main_text

MENU = "<div class=a1><a href=/>Home</a> | <a href=/news>News</a></div>"
FOOTER = "<div class=a9>Copyright 2020 Site. All rights reserved.</div>"

LAYOUTS = {
    "comments-beside": "<div class=w><div class=k><h1>{title}</h1>{story}</div>"
    "<div class=m><h3>Your views</h3>{boxes}</div></div>",
    "comments-inside": "<div class=k><h1>{title}</h1>{story}"
    "<div><h3>Comments</h3>{boxes}</div></div>",
    "comments-listed": "<div class=k><h1>{title}</h1>{story}</div>"
    "<div class=m><h3>4 Responses</h3><ol>{items}</ol></div>",
    "comments-running-on": "<article><h2>{title}</h2>{story}"
    "<h3>Kommentare (3)</h3>{lines}</article>",
    "comments-allowed": "<div class='post comments-open'><h1>{title}</h1>{story}</div>"
    "<div id=comments>{boxes}</div>",
    "table": "<table><tr><td colspan=3>Since 1999<tr><td><a href=x>{aside}</a>"
    "<td><h2>{title}</h2>{story}<td>{aside}</table>",
    "numbered-columns": "<div class=c1><h1>{title}</h1>{story}</div>"
    "<div class=c2><p>{aside}<p>About us</div>",
    "named-wrapper": "<div class='page has-sidebar'><article><h4>{title}</h4>{story}</article>"
    "<div class=sidebar>{lines}</div></div>",
    "filed-article": "<article class='post category-social tag-search'><h4>{title}</h4>{story}"
    "</article><div id=comments>{boxes}</div>",
    "nameless": "<div><h1>{title}</h1>{story}</div><div>{aside}</div>",
}


def make_page_and_article(layout: str, seed: int) -> tuple[str, str]:
    rng = random.Random(seed)
    title = generate_text(seed + 5_000, 4)
    paragraphs = generate_text(seed + 9_000, 12 * rng.randint(2, 12)).split("\n")
    lengths = rng.choices([8, 40, 150], k=rng.choice([0, 1, 1, 2, 3, 6]))
    comments = [
        generate_text(99 * seed + n, n_words, "south")
        for n, n_words in enumerate(lengths)
    ]
    body = layout.format(
        title=title,
        story="".join(f"<p>{line}</p>" for line in paragraphs),
        aside=generate_text(seed, 10, "east"),
        boxes="".join(
            f"<div class=z><b>Name</b><p>{text}</p></div>" for text in comments
        ),
        items="".join(
            f"<li><cite>Name</cite> says:<p>{text}</p></li>" for text in comments
        ),
        lines="".join(f"<p><b>Name</b>: {text}</p>" for text in comments),
    )
    return f"<title>{title} - Site</title>{MENU}{body}{FOOTER}", "\n".join(
        [title, *paragraphs]
    )


@pytest.fixture(scope="module")
def extracted(spark):
    rows = [
        (seed, f"http://{host}.test/", make_page_and_article(layout, seed)[0])
        for host, layout in LAYOUTS.items()
        for seed in range(30)
    ]
    result_df = extract_main_text(
        make_df(spark, rows, "page_id long, url string, html string")
    )
    return {(row.url, row.page_id): row.text for row in result_df.collect()}


@pytest.mark.parametrize("host", LAYOUTS)
def test_extracted_text_matches_article(extracted, host):
    for seed in range(30):
        assert (
            extracted[f"http://{host}.test/", seed]
            == make_page_and_article(LAYOUTS[host], seed)[1]
        )


def test_comment_section_ends_at_next_heading_of_same_level():
    html = """<article><h2>Responses</h2><p>One<h2>Comments on the law</h2><p>Two
        <h2>2 comments</h2><h3>Name</h3><p>Me too<h2>Sources</h2><p>Three</article>"""
    expected = ["Responses", "One", "Comments on the law", "Two", "Sources", "Three"]
    assert PageLayout(html).main_text({}).split("\n") == expected


@pytest.mark.parametrize("around", ["article", "div"])
@pytest.mark.parametrize(
    "part",
    [
        "<section id=side-effects><p>Two</section>",
        "<section id=related-work><p>Two</section>",
        "<div class='text marketShare'><p>Two</div>",
        "<p id=search-strategy>Two",
        "<p><span class=side-effect>Two</span>",
    ],
)
def test_keeps_article_content_with_boilerplate_keyword_in_id_or_class(around, part):
    attributes = [
        "id=related",
        "class='x ad'",
        "class=ad-slot2",
        "class=socialShare",
        "role=search",
    ]
    boilerplate = "".join(f"<div {attribute}>Buy</div>" for attribute in attributes)
    article = (
        f"<{around}><h1>Title</h1><p>One</p>{part}{boilerplate}<p>Three</{around}>"
    )
    html = f"<div class=promo-acme><h1>Sale</h1></div>{article}<div id=acme-side>{generate_text(1, 90)}"
    assert PageLayout(html).main_text({}) == "Title\nOne\nTwo\nThree"


def test_section_with_topic_id_counts_toward_content_slot():
    first = generate_text(1, 12)
    second = generate_text(2, 12)
    html = f"""<div><h1>Title</h1><div id=uses><h2>Uses</h2><p>{first}</div>
        <div id=side-effects><h2>Side effects</h2><p>{second}</div></div>"""
    expected = ["Title", "Uses", first, "Side effects", second]
    assert PageLayout(html).main_text({}).split("\n") == expected


def test_host_template_distinguishes_ads_from_article_sections(spark):
    def make_page(seed: int) -> tuple[str, str]:
        lines = [generate_text(10 * seed + n, 12) for n in range(4 if seed < 3 else 3)]
        title, opening, effects, *related_lines = lines
        related_html = "".join(
            f"<div id=related-work><p>{line}</div>" for line in related_lines
        )
        html = f"""{MENU}<article><h1>{title}</h1><p>{opening}
            <div class=ad-acme>{generate_text(seed, 9, "east")}</div>
            <section id=side-effects><p>{effects}</section>{related_html}</article>{FOOTER}"""
        return html, "\n".join(lines)

    cases = [make_page(seed) for seed in range(12)]
    rows = [(n, "http://remedies.test/", html) for n, (html, _) in enumerate(cases)]
    result_df = extract_main_text(
        make_df(spark, rows, "page_id long, url string, html string")
    )
    assert [row.text for row in result_df.orderBy("page_id").collect()] == [
        text for _, text in cases
    ]


def test_removes_link_list_and_its_label():
    link_list = "<div><p>Pass it on</p><ul><li><a href=a>Mail</a><li><a href=b>Post</a></ul></div>"
    html = f"<div><h1>Title</h1><p>One</p>{link_list}<p>Two</p></div>"
    assert PageLayout(html).main_text({}) == "Title\nOne\nTwo"


def test_keeps_short_section_next_to_long_section():
    lines = [" ".join(generate_text(1, 90).split()), generate_text(2, 6)]
    html = "<div><h1>Title</h1>" + "".join(f"<div>{line}</div>" for line in lines)
    assert PageLayout(html).main_text({}).split("\n") == ["Title", *lines]


@pytest.mark.parametrize(
    "beside",
    [
        f"<td><p>{generate_text(2, 60)}</table>",
        f"</table><div><ol>{f'<li><cite>Name</cite><p>{generate_text(2, 20)}' * 4}</ol></div>",
    ],
    ids=["column", "list"],
)
def test_excludes_longer_adjacent_text_without_template(beside):
    html = f"<table><tr><td><h1>Title</h1><p>{generate_text(1, 12)}{beside}"
    assert PageLayout(html).main_text({}).split("\n") == ["Title", generate_text(1, 12)]


def test_infers_template_per_host_layout_and_keeps_duplicate_articles(spark):
    def make_page(layout: str, seed: int, quoted: bool) -> tuple[str, str]:
        title = generate_text(seed, 4)
        line = generate_text(seed + 500, 12)
        notice = generate_text(ord(layout), 200, "east")
        tag = "blockquote" if quoted else "p"
        article = f"<h1>{title}</h1><{tag}>{line}</{tag}><p class=t>Tell a friend</p>"
        html = f"<div class={layout}><div class=n>{notice}</div><div class=s>{article}</div></div>"
        return html, f"{title}\n{line}"

    cases = [make_page("qwer"[n % 4], n, quoted=False) for n in range(44)] + [
        make_page("q", 99, True)
    ] * 6
    rows = [(n, "http://layouts.test/", html) for n, (html, _) in enumerate(cases)]
    result_df = extract_main_text(
        make_df(spark, rows, "page_id long, url string, html string")
    )
    assert [row.text for row in result_df.orderBy("page_id").collect()] == [
        text for _, text in cases
    ]
