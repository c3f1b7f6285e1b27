"""Tests for main text extraction from HTML. All pages are synthetic."""

import html
import math
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from ledgersift.llm import main_text as densities
from ledgersift.llm import queries
from ledgersift.llm.dom import Page
from ledgersift.llm.main_text import composite_density, extract, main_text
from tests.comparing import collect_rows, run_sql
from tests.llm.corpora import make_df, get_executed_plan, random_text

FRAGMENTS = "< > </ <! <p> <a href=x> </a> <div> </div> <h1> <main> <article> <form> ' & x".split()
LAYOUTS = {
    "semantic": """<header><h1><a href=/>Site</a></h1><nav>{menu}</nav></header><main><article><header>{title}
        </header>{first}<aside>{note}</aside>{second}<footer>{note}</footer></article><section id=comments>
        <article>{comments}</article></section></main><form><p>{note}<input></form><footer>{note}</footer>""",
    "named": """<div class="page has-sidebar"><div id=siteHeader>{note}{menu}</div><div class=cookie-bar>{note}
        </div><div class=post>{title}<div class=entry>{first}<div class="ad slot">{note}</div>{second}</div>
        </div><div class=comments>{comments}</div><div class=sidebar><p>{note}</p>{menu}</div></div>""",
    "unnamed": """<div class=x1>{menu}</div><div class=x2>{note} <a href=/ok>OK</a></div><div class=x3>
        <div class=x4>{title}{first}<div class=x5>{menu}</div>{second}</div><div class=x6>{comments}</div></div>
        <div class=x7>{note} {menu}</div>""",
    "bare": "<div>{menu}</div><div>{note}</div><div>{title}{first}{second}</div><div>{comments}</div><div>{note}</div>",
    "split": """<div>{menu}</div><div>{title}<div class=part>{first}</div><div>{menu}</div><div class=part>{second}
        </div></div><div>{note} {menu}</div>""",
    "sections": "<nav>{menu}</nav><main>{title}<section>{first}</section><section>{second}</section></main>{note}",
    "table": "<table><tr><td colspan=2>{note}<tr><td>{menu}<td>{title}{first}{second}<tr><td>{note} {menu}</table>",
    "form": "<form><div class=menu>{menu}</div><div>{title}{first}{second}</div><div id=footer>{note}</div></form>",
    "lead": "<nav>{menu}</nav><article>{title}{first}</article><div>{second}</div><div>{note} {menu}</div>",
    "teaser": """<nav>{menu}</nav><article><h1>Elsewhere</h1><p>{note}</p></article><div>{title}{first}{second}
        </div><div>{note} {menu}</div>""",
    "nested": "<nav>{menu}</nav><article><header>{title}{first}</header><div><div>{second}</div></div></article>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_every_layout(layout):
    for seed in range(40):
        rng = random.Random(seed)
        title = random_text(rng, 5)
        halves = [
            [
                random_text(rng, 60),
                *(
                    random_text(rng, rng.choice([1, 8, 40, 90]))
                    for _ in range(seed % 4)
                ),
            ]
            for _ in "ab"
        ]
        first, second = (
            "".join(f"<p>{block}</p>\n" for block in half) for half in halves
        )
        comments = (
            f"<div><a href=/u>reader</a> <span>today</span><p>{random_text(rng, 20, 'west')}</div>"
            for _ in range(4)
        )
        page = LAYOUTS[layout].format(
            title=f"<h1>{title}</h1>",
            first=first,
            second=re.sub(r" (\w+) ", r" <a href=/x>\1</a> ", second, count=1),
            menu="<ul>"
            + "".join(
                f"<li><a href=/{i}>{random_text(rng, 2, 'north')}</a>" for i in range(6)
            )
            + "</ul>",
            note=random_text(rng, 12, "north"),
            comments="".join(comments),
        )
        assert extract(page) == "\n".join([title, *halves[0], *halves[1]]), seed


@pytest.mark.parametrize(
    "page, text",
    [
        ("", ""),
        ("just  text", "just text"),
        ("<p>a &amp;lt; b&nbsp;&#233;&#xE9;&copy &am</p>", "a &lt; b éé© &am"),
        (
            "<p>un<b>bro</b>ken\n\t<i>words</i> </p><p> next<br>line",
            "unbroken words\nnext\nline",
        ),
        (
            "<title>t</title><script>var a='</p>'</script><style>p{}</style><p>x<!-- <p>y -->z",
            "xz",
        ),
        (
            '<P TITLE="a>b">1 < 2</P><![endif]><p hidden>no<p style="display: none">no',
            "1 < 2",
        ),
        (
            "<article><h1>T</h1><ul><li>a<li>b</ul><table><tr><td>c<td>d</table></article>",
            "T\na\nb\nc\nd",
        ),
        (
            "<article><h1>T</h1><pre><span class=comment># kept</span></pre></article>",
            "T\n# kept",
        ),
        (
            "<nav><a href=/>Home</a></nav><div class=ad>Buy</div><article></article><footer>End</footer>",
            "",
        ),
        ("<div><a href=/a>one</a> <a href=/b>two</a></div>", ""),
        (
            "<div class=with-sidebar><div><p>one two<p>three</div><div class=sidebar>x</div></div>",
            "one two\nthree",
        ),
        ("</div><p>open <script>never closed", "open"),
    ],
)
def test_small_pages(page, text):
    assert extract(page) == text


@pytest.mark.parametrize("paragraphs", [2, 5, 40])
def test_keeps_body_of_any_length_adjacent_to_lead(paragraphs):
    rng = random.Random(paragraphs)
    lead, *body = (random_text(rng, 30) for _ in range(paragraphs + 1))
    page = f"<article><h1>T</h1><p>{lead}</article><div><div><p>{'<p>'.join(body)}</div></div>"
    assert extract(page) == "\n".join(["T", lead, *body])


TOPIC_NAME_LAYOUTS = [
    "<article class='post category-social'><h2>{0}</h2><p>{1}<p>{2}<p>{3}</article>",
    "<h1>{0}</h1><article class='post tag-cookies'><p>{1}<p>{2}<p>{3}</article>",
    "<article><h1>{0}</h1><p>{1}<section id=market-share><h2>{2}</h2><p>{3}</section></article>",
    "<article><h1>{0}</h1><p>{1}<section id=cookies><h2>{2}</h2><p>{3}</section></article>",
    "<article><h1>{0}</h1><p>{1}<h2 id=Social_history>{2}</h2><p>{3}</article>",
    "<article><h1>{0}</h1><p>{1}<p><span class=share-price>{2}</span><p><b class=ad>{3}</b></article>",
    "<div class=social><h2>{0}</h2><p>{1}<p>{2}<p>{3}</div>",
]


@pytest.mark.parametrize("article", TOPIC_NAME_LAYOUTS)
def test_keeps_content_with_boilerplate_like_class_or_id(article):
    blocks = [
        random_text(random.Random(n_words), n_words) for n_words in (4, 50, 2, 30)
    ]
    page = f"<nav><a href=/>Home</a></nav>{article.format(*blocks)}<footer><p>All rights reserved</footer>"
    assert extract(page) == "\n".join(blocks)


@pytest.mark.parametrize("name", ["kommentare", "legal"])
@pytest.mark.parametrize("paragraphs", [1, 3, 6])
def test_excludes_block_with_unknown_class_after_complete_article(name, paragraphs):
    rng = random.Random(paragraphs)
    body = [random_text(rng, 50) for _ in range(3)]
    boilerplate = [random_text(rng, 50, "west") for _ in range(paragraphs)]
    page = f"<article><h1>T</h1><p>{'<p>'.join(body)}</article><div class={name}><p>{'<p>'.join(boilerplate)}</div>"
    assert extract(page) == "\n".join(["T", *body])


def random_tree(rng, depth):
    """Return a random (tag, text, children) tree of nested blocks with paragraphs and links."""
    if not depth or rng.random() < 0.3:
        return rng.choice("ppa"), random_text(rng, rng.randint(1, 40)), []
    return "div", "", [random_tree(rng, depth - 1) for _ in range(rng.randint(2, 4))]


def test_densities_and_peak_match_recursive_reference():
    def flatten(tree):
        return [
            tree,
            *(descendant for child in tree[2] for descendant in flatten(child)),
        ]

    def count_chars(tree, tags="ap"):
        return sum(len(text) for tag, text, _ in flatten(tree) if tag in tags)

    def compute_density(tree):
        descendants = flatten(tree)[1:]
        chars = count_chars(tree)
        link_chars = count_chars(tree, "a")
        n_tags = len(descendants) or 1
        n_links = sum(tag == "a" for tag, _, _ in descendants) or 1
        link_ratio = count_chars(body, "a") / count_chars(body)
        base = math.log(
            chars / (chars - link_chars or 1) * (link_chars or 1)
            + link_ratio * chars
            + math.e
        )
        return (
            chars
            / n_tags
            * math.log(chars / (link_chars or 1) * n_tags / n_links, base)
        )

    def render_html(tree):
        return f"<{tree[0]} href=x>{tree[1]}{''.join(map(render_html, tree[2]))}</{tree[0]}>"

    for seed in range(50):
        body = (
            "body",
            "",
            [random_tree(random.Random(seed + offset), 3) for offset in (0, 100)],
        )
        subtrees, nodes = flatten(body), densities._build_tree(Page(render_html(body)))
        densities._compute_densities(nodes)
        expected_sums = [
            sum(map(compute_density, tree[2] or [tree])) for tree in subtrees
        ]
        assert [node.density for node in nodes] == pytest.approx(
            list(map(compute_density, subtrees))
        )
        assert [node.density_sum for node in nodes] == pytest.approx(expected_sums)
        assert [
            peak.density_sum for peak in densities._find_density_peaks(nodes)
        ] == pytest.approx([max(expected_sums)])


def test_links_lower_the_density():
    no_links, some_links, all_links = (
        composite_density(300, 6, link_chars, n_links, 0.1)
        for link_chars, n_links in [(0, 0), (60, 2), (300, 6)]
    )
    assert no_links > some_links > all_links == 0


def test_pathological_markup_takes_linear_time():
    assert extract("<div><b>" * 20_000 + "deep" + "</i>" * 20_000) == "deep"
    assert extract("<p>x" + "<a " * 100_000) == "x"
    assert extract("<p>x&#" + "9" * 9000) == "x\N{REPLACEMENT CHARACTER}"


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS)))
def test_arbitrary_markup_yields_whitespace_normalized_text(fragments):
    assert all(
        line == " ".join(line.split())
        for line in extract(" ".join(fragments)).splitlines()
    )


def test_handles_null_empty_duplicate_and_large_pages(spark):
    blocks = [f"paragraph {number}" for number in range(30_000)]
    pages = [None, "", "<p>same", "<p>same", "<article><p>" + "<p>".join(blocks)]
    result = make_df(spark, enumerate(pages)).select("doc_id", main_text(col("text")))
    assert sorted(collect_rows(result)) == list(
        enumerate(["", "", "same", "same", "\n".join(blocks)])
    )
    assert collect_rows(make_df(spark, []).select(main_text(col("text")))) == []


def test_query_returns_full_articles_without_a_shuffle(spark, medium_dir):
    expected = []
    for page_id, url, page in run_sql(medium_dir, "FROM pages"):
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )
        expected.append((page_id, url, text, len(text)))
    result = queries.page_texts(spark, medium_dir)
    assert "Exchange" not in get_executed_plan(result)
    assert sorted(collect_rows(result)) == sorted(expected)
