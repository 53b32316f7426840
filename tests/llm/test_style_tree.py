import math
import random
import time

import pytest

from farehouse.llm.page_layout import Layout
from farehouse.llm.style_tree import extract_main_text, site_style_tree
from tests.compare import assert_same_rows
from tests.llm.corpus import LONG_TEXT, prose, make_web_pages, with_conflicting_columns

SLOGAN = "All the news of the valley, told at length and the same on every page of this site."


def make_templated_page(
    title: str, paragraphs: list[str], offer: str = "Buy now"
) -> str:
    """Build an HTML page with no semantic markup to distinguish content from boilerplate."""
    body = "".join(f"<p>{text}" for text in paragraphs)
    return (
        f'<div class="a">{SLOGAN}</div><div class="b"><h2>{title}</h2>{body}'
        f'<div class="c">Tell a friend</div></div><div class="d"><p>{offer}</div>'
    )


def blocks(html: str) -> list[str]:
    return [block.text for block in Layout(html).blocks]


def test_entropy_removes_site_boilerplate_without_markup_hints(spark, join_route):
    rng = random.Random(11)
    articles = [[prose(rng, 12) for _ in range(rng.randint(2, 4))] for _ in range(20)]
    rows = [
        (
            n,
            f"https://News.example:{n}/{n}",
            make_templated_page(title, body, f"Offer {n % 2}"),
        )
        for n, (title, *body) in enumerate(articles)
    ]
    texts = ["\n".join(article) for article in articles]
    rows += [(100 + n, *rows[0][1:]) for n in range(200)] + [rows[0]]
    texts += texts[:1] * 201
    rows.append((999, "http://other.example/", f'<div class="a">{SLOGAN}</div>'))
    texts.append(SLOGAN)

    pages = with_conflicting_columns(
        make_web_pages(spark, rows), "text page host noise"
    )
    extracted = extract_main_text(pages, markup_hints=False)
    assert_same_rows(extracted, [(*row[:2], text) for row, text in zip(rows, texts)])


def test_importance_matches_hand_computed_entropy(spark):
    fragments = ["<p>same</p>", "<p>same</p>", "<p>this</p>", "<h3>that</h3>"]
    rows = [
        (n, "http://a.example/", f"<div>{html}</div>{n}")
        for n, html in enumerate(fragments)
    ]
    tree = {
        row.label: row for row in site_style_tree(make_web_pages(spark, rows)).collect()
    }

    entropy = -(0.75 * math.log(0.75, 4) + 0.25 * math.log(0.25, 4))
    p_score = 1 - 2 / 3 * math.log(2, 3)
    assert (tree["p"].pages, tree["p"].parent) == (3, tree["div"].node)
    assert tree["p"].importance == pytest.approx(p_score) and tree["h3"].importance == 1
    assert tree["div"].presentation == pytest.approx(entropy)
    assert tree["div"].importance == pytest.approx(
        0.1 * entropy + 0.9 * (0.75 * p_score + 0.25)
    )


def test_single_page_sites_fall_back_to_markup_hints(spark):
    story = (
        "The story itself, long enough to be most of what this small page has to say."
    )
    cases = {
        None: "",
        "": "",
        "just text": "just text",
        f"<p>{LONG_TEXT}": LONG_TEXT,
        "<nav>Menu</nav><article></article><footer>Foot</footer>": "",
        "<header><h1>Site</h1></header><div id=cookieBanner>Accept</div><main><article>"
        f"<header><h1>Title</h1></header><p>{story}<aside>Aside</aside><div class=ad-slot>Ad</div>"
        "<p><a href=/source>A source</a><form><p>Vote</form></article>"
        "<section class=comments><article>Reader</article></section></main><div>Unnamed</div>": (
            f"Title\n{story}\nA source"
        ),
        f"<form><div class=with-sidebar><h1>Title</h1><p>{story}</div><div>Rest</div></form>": (
            f"Title\n{story}"
        ),
        f"<div class=a><h2>Title</h2>{f'<p>{story * 2}' * 2}</div><div class=b>{story * 9}</div>": (
            f"Title\n{story * 2}\n{story * 2}"
        ),
        f"<ul><li><a href=/>Home</a><li><a href=/a>More</a></ul><div><p>{story}</div>": story,
    }
    urls = [None, *(f"http://site{n}.example/" for n in range(1, len(cases)))]
    extracted = extract_main_text(
        make_web_pages(spark, zip(range(len(cases)), urls, cases))
    )
    assert_same_rows(extracted, zip(range(len(cases)), urls, cases.values()))


def test_keeps_repeated_article_text_but_removes_nested_boilerplate(spark):
    page = "<article><h2>Method</h2><p>Step {0}<div class=k>Follow us</div><p>The end</article>"
    rows = [(n, "http://a.example/", page.format(n)) for n in range(6)]
    extracted = extract_main_text(make_web_pages(spark, rows)).select("text")
    assert_same_rows(extracted, [(f"Method\nStep {n}\nThe end",) for n in range(6)])
    assert extract_main_text(make_web_pages(spark, [])).collect() == []


@pytest.mark.parametrize(
    ("html", "expected"),
    [
        ("<P>a &amp;lt; b&#33;&nbsp; c\n<B>d</b>e<p>f", ["a &lt; b! c de", "f"]),
        ("1 < 2 <a title='x > y'>so</a><!-- <p>no -->", ["1 < 2 so"]),
        ('<title>t</title><script>"</p><p>"</script >a<style>p{}', ["a"]),
        ("a<br>b<br> <br/>c<hr>d", ["a b", "c", "d"]),
        ("<table><tr><td>a<td><b>b<tr><td>c</table></div>d", ["a", "b", "c", "d"]),
        (
            "a<span hidden>b</span><svg/>c<button>d</button><p style='display: none'>e",
            ["ac"],
        ),
        ("&#" + "0" * 5000 + "65;&#" + "9" * 5000 + ";&#xD800;", ["A\ufffd\ufffd"]),
    ],
)
def test_parses_malformed_and_edge_case_html(html, expected):
    assert blocks(html) == expected


@pytest.mark.parametrize(
    "piece", ["<div>x", "<a ", '<a b="', "<!--", "</i>", "<script>", "<li>"]
)
def test_parses_pathological_html_in_linear_time(piece):
    start_time = time.process_time()
    Layout(piece * 50_000).apply_markup_hints()
    assert time.process_time() - start_time < 5
