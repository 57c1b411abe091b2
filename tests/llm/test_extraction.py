"""Templates are deduced from sites that are made up for the tests."""

import html
import re
from collections import defaultdict

import pytest

from stockflow.llm import jobs, tables
from stockflow.llm.articles import build_outline
from stockflow.llm.extraction import (
    _build_outlines,
    _find_shared_tokens,
    find_misordered_classes,
    extract_main_text,
)
from stockflow.llm.markup import tokenize
from tests.llm.support import collect_by_id, pages, generate_text
from tests.support import get_data_dir, to_sorted_tuples


def unmarked_site(n):
    """Return the HTML of a page without semantic markup, and its expected main text.

    The article on page 0 is shorter than its sidebar, so identifying it requires the site's other pages.
    """
    paragraphs = (
        [generate_text(100 * n + k, 80) for k in range(2 + n % 3)] if n else ["Brief."]
    )
    paragraphs += ["A line that every article has."] if n else []
    page = f"""<html><body><div class=top>The Daily Example, since 1901</div>
        <div class=cols><div class=left><p>{generate_text(1000 + n, 25)}</p></div>
        <div class=right id=post-{n}><h1>Title {n}</h1>{"".join(f"<p>{text}" for text in paragraphs)}
        <div class=end>Thank you for reading.</div></div></div>
        <div class=bottom>Served in {n} ms</div></body></html>"""
    return page, "\n\n".join([f"Title {n}", *paragraphs])


def test_template_extracts_article_and_drops_boilerplate(spark, monkeypatch):
    rows = [(n, f"https://Daily.example:{n}/", unmarked_site(n)[0]) for n in range(12)]
    rows.append((99, "https://elsewhere.example/", unmarked_site(0)[0]))
    actual = collect_by_id(extract_main_text(pages(spark, rows)))
    assert [actual[n][2:] for n in range(12)] == [
        (unmarked_site(n)[1], True) for n in range(12)
    ]
    assert not actual[99].by_template and actual[99].text != actual[0].text
    monkeypatch.setattr(tables, "MAX_BROADCAST_CELLS", 0)
    assert collect_by_id(extract_main_text(pages(spark, rows))) == actual


def test_rare_layout_on_large_host_gets_separate_template(spark):
    def make_common_page(n):
        return (
            f"<html><body><div class=menu>Welcome</div><div class=story><p>{generate_text(n)}</div></body></html>",
            generate_text(n),
        )

    outlier = (
        f"<html><body><div class=a>{generate_text(500, 5)}</div><div class=b>{generate_text(501)}</div></body></html>",
        generate_text(501),
    )
    site = [
        *map(unmarked_site, range(12)),
        *map(make_common_page, range(12, 132)),
        outlier,
    ]
    rows = [(n, f"https://daily.example/{n}", page) for n, (page, _) in enumerate(site)]
    actual = collect_by_id(extract_main_text(pages(spark, rows)))
    assert [actual[n][2:] for n in range(len(site))] == [
        (text, page != outlier[0]) for page, text in site
    ]


def test_keeps_lead_between_headline_and_body(spark):
    def make_article_page(n):
        blocks = [
            f"Title {n}",
            generate_text(n, 8),
            generate_text(50 + n, 6),
            generate_text(100 + n, 150),
        ]
        page = """<main><h1>{}</h1><p class=lead>{}</p><div class=ad>Buy</div><p class=hint>Read on.</p>
            <div class=intro>{}</div><div class=body><p>{}</div></main>"""
        return page.format(*blocks), "\n\n".join(blocks)

    two_column_page = f"<div class=top><h1>Head</h1><p>Lead</div><div class=left>Aside</div><div class=right>{generate_text(9)}</div>"
    rows = [
        *((n, "https://daily.example/", make_article_page(n)[0]) for n in range(6)),
        (6, "https://lone.example/", two_column_page),
    ]
    expected = [
        *(make_article_page(n)[1] for n in range(6)),
        f"Head\n\nLead\n\n{generate_text(9)}",
    ]
    assert [
        row[2] for row in to_sorted_tuples(extract_main_text(pages(spark, rows)))
    ] == expected


# Maps each case to (page HTML, expected article blocks separated by "|"). Placeholder values vary per page.
SITE_TEMPLATES = {
    "short article in a form": (
        "<form><div class=top>Site</div><div><h1>{h}</h1><p>{s}</div></form>",
        "{h}|{s}",
    ),
    "lesser headline in a form": (
        "<form><h1>Site</h1><h2>{h}</h2><p>{a}<div class=ad>{b}</div></form>",
        "{h}|{a}",
    ),
    "no headline in a form": (
        "<form><p>{s}</p></form><div>Served in {n} ms</div>",
        "{s}",
    ),
    "second part after an advert": (
        "<div class=one><h1>{h}</h1><p>{a}</div><div class=ad>{b}</div><div class=two><h2>More</h2><p>{s}</div>"
        "<div class=end><p>Thanks for reading.</div><div class=bottom><p>Served in {n} ms</div>",
        "{h}|{a}|More|{s}",
    ),
    "first part before an advert": (
        "<div class=one><p>{s}</div><div class=ad>Buy</div><div><p>{a}</div>",
        "{s}|{a}",
    ),
    "named after its topic": (
        "<h1>{h}</h1><p class=by>{s}</p><article class='post social-policy'><p>{a}<h2 id=related-work>Related work</h2>"
        "<p>{s}</article><div class=comment-list><p>{b}</div>",
        "{h}|{s}|{a}|Related work|{s}",
    ),
    "named as furniture": (
        "<p>Welcome.</p><h1>{h}</h1><div class=notice><p>{a}</div><footer>{b}</footer>",
        "{h}|{a}",
    ),
    "tagged as furniture": (
        "<div>Welcome to our site.</div><aside><p>{a}</aside>",
        "{a}",
    ),
    "shared subheading": (
        "<article><h1>{h}</h1><h2>Ingredients</h2><div class=size>Serves {n}</div><p>{a}<h3>Share</h3></article>",
        "{h}|Ingredients|Serves {n}|{a}",
    ),
    "long comments": (
        "<div><h1>{h}</h1><p>{s}</div><div class=reader-comments><h2>{s}</h2><p>{b}</div>",
        "{h}|{s}",
    ),
    "one article crawled often": (
        f"<div class=story><h1>Head</h1><p>{generate_text(1)}</div><div class=a>Served in {{n}} ms</div><div class=b>{{h}}",
        f"Head|{generate_text(1)}",
    ),
    "one article under many headlines": (
        f"<div class=story><h1>{{h}}</h1><p>{generate_text(2)}</div>",
        f"{{h}}|{generate_text(2)}",
    ),
}


def render_template(template, n):
    return template.format(
        n=n,
        h=generate_text(n, 3).rstrip("."),
        s=generate_text(100 + n, 6),
        a=generate_text(200 + n, 90),
        b=generate_text(300 + n, 200),
    )


@pytest.fixture(scope="module")
def site_texts(spark):
    rows = [
        (
            n,
            f"https://{num_pages}.{site_index}.example/{name}",
            render_template(page, n),
        )
        for site_index, (name, (page, _)) in enumerate(SITE_TEMPLATES.items())
        for num_pages in (2, 8)
        for n in range(num_pages)
    ]
    return to_sorted_tuples(extract_main_text(pages(spark, rows)))


@pytest.mark.parametrize("name", SITE_TEMPLATES)
def test_extracts_exact_article_on_small_and_large_hosts(site_texts, name):
    actual = [(n, text) for n, url, text, _ in site_texts if url.endswith(f"/{name}")]
    assert actual == [
        (n, render_template(SITE_TEMPLATES[name][1], n).replace("|", "\n\n"))
        for n in [0, 0, 1, *range(1, 8)]
    ]


def test_equivalence_classes_group_tokens_by_occurrence_vector(spark):
    pages_by_host = {
        "a": [unmarked_site(n)[0] for n in range(7)],
        "b": [render_template(page, 0) for page, _ in SITE_TEMPLATES.values()],
    }
    expected = defaultdict(set)
    for host, host_pages in pages_by_host.items():
        token_counts = [
            {token.code: token.times for token in build_outline(tokenize(page))}
            for page in host_pages
        ]
        for code in set().union(*token_counts):
            vector = tuple(page_counts.get(code, 0) for page_counts in token_counts)
            if sum(map(bool, vector)) > 1:
                expected[host, vector].add(code)
    rows = [
        (n, f"http://{host}/", page)
        for host, host_pages in pages_by_host.items()
        for n, page in enumerate(host_pages)
    ]
    classes_df = (
        _find_shared_tokens(_build_outlines(pages(spark, rows)))
        .groupBy("host", "vector")
        .agg({"code": "collect_list"})
    )
    assert sorted(sorted(codes) for *_, codes in classes_df.collect()) == sorted(
        map(sorted, expected.values())
    )


def test_equivalence_classes_must_be_ordered_and_nested():
    class_by_token = {1: 10, 2: 10, 3: 20, 4: 20}
    assert find_misordered_classes([1, 3, 4, 9, 3, 4, 2], class_by_token) == set()
    assert find_misordered_classes([1, 3, 4, 4, 3, 2], class_by_token) == {20}
    assert find_misordered_classes([1, 3, 2, 4], class_by_token) == {20}


# Maps page HTML to its expected main text. Each page is the only one on its host.
STANDALONE_PAGES = {
    None: "",
    "": "",
    "just 1 < 2 text": "just 1 < 2 text",
    "<nav><a href=/>Home</a></nav><article></article><footer>c</footer>": "",
    "<P title='a>b'>A&amp;B &#233;&lt;i&gt;\n\t c<B>d</b><br>e<p>f<!-- <p>no --></i>g": "A&B é<i> cd e\n\nfg",
    "<title>t</title><script>s = '</p><p>no'</script><style>p{}</style><ul><li>one<li>two</ul>": "one\n\ntwo",
    """<header><h1>Site</h1></header><div class=cookie-notice>Accept</div><article><header><h1>Head</h1></header>
       <p>Body <a href=x>link</a><button>Like</button>.</p><div class="ad">Buy</div><form>Mail<input></form>
       <p hidden>no<section id=comments><article><p>A very long reader comment, longer than all the rest.</p>
       </article></section></article><aside>More</aside>""": "Head\n\nBody link.",
    f"<div><h1>Head</h1><div class=text><p>{generate_text(1)}</div></div>": f"Head\n\n{generate_text(1)}",
    f"<div class=x>{generate_text(3)}</div><article><p>{generate_text(4, 30)}</article>": generate_text(
        4, 30
    ),
    f"<ul><li><a href=/>Home</a></ul><section>{generate_text(5)}</section><section>End</section>": f"{generate_text(5)}\n\nEnd",
    "<div>" * 5000 + "<b>" * 5000 + "deep" + "</i>" * 5000: "deep",
    f"<article>{'<p>again</p>' * 20_000}<p>{generate_text(2, 50_000)}<a href='": "again\n\n"
    * 20_000
    + generate_text(2, 50_000),
}


def test_handles_standalone_and_malformed_pages(spark):
    rows = [
        (n, f"http://host{n}.example/", page) for n, page in enumerate(STANDALONE_PAGES)
    ]
    assert [
        row[2] for row in to_sorted_tuples(extract_main_text(pages(spark, rows)))
    ] == list(STANDALONE_PAGES.values())


def test_extracts_article_inside_boilerplate_like_wrappers(spark):
    article_html = f"<h1>Head</h1><p>{generate_text(6)}</p>"
    text = f"Head\n\n{generate_text(6)}"
    boilerplate_html = f"<div class=sidebar>{generate_text(7, 90)}</div><div class=comments><p>{generate_text(8, 200)}</div>"
    expected = {
        f"<form id=page><nav>Home</nav><div>{article_html}</div>{boilerplate_html}</form>": text,
        f"<form><div class=content-sidebar-wrap><article class=comments-open>{article_html}</article>{boilerplate_html}": text,
        f"<article>{article_html}</article><section class=comments><h1>Replies</h1><p>{generate_text(8, 200)}</section>": text,
        "<div class=masthead><h1>Site</h1><p>News since 1901</div><article></article>": "",
        f"<div hidden>{article_html}</div>": "",
        f"<aside><div class=widget>{article_html}</div></aside>": "",
    }
    rows = [(n, f"http://host{n}.example/", page) for n, page in enumerate(expected)]
    assert [
        row[2] for row in to_sorted_tuples(extract_main_text(pages(spark, rows)))
    ] == list(expected.values())


def test_duplicate_pages_are_not_treated_as_template(spark):
    rows = [(None, None, "<article><h2>Head</h2><p>Body</p></article>")] * 6
    assert (
        to_sorted_tuples(extract_main_text(pages(spark, rows)).drop("by_template"))
        == [(None, None, "Head\n\nBody")] * 6
    )
    assert extract_main_text(pages(spark, [])).isEmpty()


def test_job_returns_exact_article_text(spark):
    actual = collect_by_id(jobs.page_texts(spark, get_data_dir("sf0.01")))
    for page in jobs.read_table(spark, get_data_dir("sf0.01"), "pages").collect():
        parts = re.split(
            "</?(?:p|h1)>", re.search("<article>(.*)</article>", page.html, re.S)[1]
        )
        blocks = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", part)).split())
            for part in parts
        )
        text = "\n\n".join(filter(None, blocks))
        assert actual[page.page_id][:4] == (page.page_id, page.url, text, len(text))
