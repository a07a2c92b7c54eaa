"""All sites and reader comments in this file are synthetic test data."""

import html
import random
import re

import pyarrow.parquet as pq
import pytest

from cabstand.llm import html_extraction, queries
from cabstand.llm.html_extraction import extract_main_text, infer_wrappers, main_text
from cabstand.llm.html_tree import Block, parse
from cabstand.llm.wrappers import Wrapper, infer_wrapper
from cabstand.sources.tables import create_local_df
from tests.llm.corpus import prose, with_conflicting_columns
from tests.support import get_data_folder, collect_sorted_rows

# Only the first site uses semantic markup. On the others, the article can only be identified by comparing pages.
SITE_TEMPLATES = {
    "marked.example": """
        <header><h1>Site</h1></header><nav>{menu}</nav><div class="cookie-bar">We use cookies.</div>
        <main class="has-sidebar"><article><header>{title}</header>{body}<div class="ad-slot">{noise}</div>
        <form><label>Mail</label><button>Send</button></form></article>
        <section id="comments"><article><p>{noise} {noise}</p></article></section></main>
        <aside>{noise}</aside><footer>{noise}</footer>""",
    "soup.example": """
        <div class="a">{menu}</div><div class="b">Welcome to our site, the best place for reading on the web.</div>
        <div class="c"><div class="d">{title}{body}<p>Did you enjoy this? Tell a friend.</p></div>
        <div class="e"><div class="f">{noise}</div></div></div><div class="g">Imprint and terms of use</div>""",
    "table.example": """
        <form><table><tr><td>{menu}<td>{title}{body}<div>Back to the top</div><td><div>{noise}</div></table></form>""",
}


def generate_page(rng, host):
    blocks = [("h1", prose(rng, 4))]
    blocks += [
        (rng.choice(["p", "p", "h2", "blockquote"]), prose(rng, 20))
        for _ in range(rng.randint(1, 6))
    ]
    title, *body = (f"<{tag}>{text}</{tag}>" for tag, text in blocks)
    menu = "".join(
        f'<li><a href="/{n}">{prose(rng, 2)}</a>' for n in range(rng.randint(2, 9))
    )
    page = SITE_TEMPLATES[host].format(
        title=title, body="".join(body), menu=f"<ul>{menu}</ul>", noise=prose(rng, 9)
    )
    return page, "\n".join(text for _, text in blocks)


def pages(spark, rows, num_partitions=3):
    return create_local_df(
        spark, rows, {"page_id": "bigint", "url": "string", "html": "string"}
    ).repartition(num_partitions)


def infer_wrapper_from_pages(*html_pages):
    return infer_wrapper(Wrapper.of_page(parse(page)) for page in html_pages)


def tokens(node):
    return (
        "#text"
        if isinstance(node, Block)
        else f"<{node.name}>{''.join(map(tokens, node.children))}</>"
    )


def test_wrapper_infers_optional_nodes_repeated_nodes_and_text_slots():
    page_a = "<h1>a</h1><p>b</p><dl><dt>c<dd>d</dl>"
    page_b = "<h1>e</h1><h2>f</h2><p>g<p>h<dl><dt>i<dd>j<dt>k<dd>l</dl>"
    wrapper = infer_wrapper_from_pages(page_a, page_b)
    assert wrapper.expression() == (
        "<body><h1>#text</>(<h2>#text</>)?(<p>#text</>)+<dl>((<dt>#text</>)?(<dd>#text</>)?)+</></>"
    )


@pytest.mark.parametrize("seed", range(40))
def test_merged_wrapper_matches_all_source_pages(seed):
    rng = random.Random(seed)

    def generate_html(depth):
        tags = rng.choices(
            ["ul", "ol", "dl", "pre", "figure", "address"], k=rng.randint(0, 3)
        )
        return "".join(
            f"<{tag}>{generate_html(depth - 1) if depth else 'x'}</{tag}>"
            for tag in tags
        )

    site = [generate_html(1) for _ in range(6)]
    merged = infer_wrapper(
        Wrapper.from_json(infer_wrapper_from_pages(*site[partition::3]).to_json())
        for partition in range(3)
    )
    assert "|" not in merged.expression()
    assert all(re.fullmatch(merged.expression(), tokens(parse(page))) for page in site)


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (
            "plain &amp;amp; simple &lt;b&gt; 1 < 2 &#x1F642;&nbsp;&copy",
            "plain &amp; simple <b> 1 < 2 🙂 ©",
        ),
        (
            "<P>un<B>closed \n\t bold<br>next<p title='a > b'>last",
            "unclosed bold\nnext\nlast",
        ),
        (
            '<title>t</title><script>x = "</p>"</script><!-- <p>no --><style>p{}</style><p>yes</p></div></p>',
            "yes",
        ),
        (
            "<p>one <span class='ad'>buy <span>it</span> now</span>two <button>go</button>three",
            "one two three",
        ),
        (
            "<article><p hidden>no</p><ul><li>a<li>b</ul><p><a href=/>link</a> and more</article>",
            "a\nb\nlink and more",
        ),
        ("<p>kept<script>never closed <p>lost", "kept"),
        ("<div>" * 5000 + "deep<nav>menu</nav>", "deep"),
        ("<p>a" + "<b c='" * 20_000, "a"),
        ("<p>a&#" + "9" * 5000 + ";", "a�"),
    ],
    ids=range(9),
)
def test_extracts_text_from_malformed_html(page, text):
    assert main_text(page) == text


@pytest.mark.parametrize(
    "layout",
    [
        "<div class=x><div class=y><h1>{0}</h1></div><div class=z><p>{1}</p><p>{2}</p></div></div><div>{noise}</div>",
        "<div><section><h1>{0}</h1><p>{1}</p></section><section><h2>{2}</h2></section></div><div>{noise}</div>",
        "<div class=x><div class=y>{0}</div><div class=y>{1}</div><div class=y>{2}</div></div><div>{noise}</div>",
        "<div class='top'><h1>Our site</h1></div><div class='x'><h2>{0}</h2>{1}<br>{2}</div><div>{noise}</div>",
        "<div><h1>{0}</h1><p>{1}</p><p>{2}</p></div><p>{noise}</p><div><div><p>{noise} {1} {1}</p></div></div>",
    ],
    ids=[
        "title apart",
        "sections",
        "divs for paragraphs",
        "site name as title",
        "long unmarked comments",
    ],
)
def test_extracts_full_article_without_boilerplate(layout):
    rng = random.Random(0)
    articles = [[prose(rng, num_words) for num_words in (9, 40, 3)] for _ in range(6)]
    site = [layout.format(*blocks, noise=prose(rng, 6)) for blocks in articles]
    wrapper = infer_wrapper_from_pages(*site).to_json()
    assert [main_text(page, wrapper).split("\n") for page in site] == articles


def test_detects_boilerplate_from_two_pages():
    site = [
        f"<h1>News</h1><div>Please log in.</div><p>Good morning.</p><p>Story {number}.</p>"
        for number in (1, 2)
    ]
    assert (
        main_text(site[0], infer_wrapper_from_pages(*site).to_json())
        == "News\nGood morning.\nStory 1."
    )


def test_duplicate_articles_are_not_treated_as_boilerplate():
    site = [
        f"<div class=ad>advert {n}</div><div><h1>Title</h1><p>The one article.</p></div>"
        for n in range(9)
    ]
    assert (
        main_text(site[0], infer_wrapper_from_pages(*site).to_json())
        == "Title\nThe one article."
    )


def test_preserves_text_shared_by_article_revisions():
    shared_text = prose(random.Random(0), 40)
    site = [
        f"<div>Please log in.</div><article><h1>Title</h1><p>{shared_text}<p>Update {n}.</article>"
        for n in range(9)
    ]
    assert (
        main_text(site[0], infer_wrapper_from_pages(*site).to_json())
        == f"Title\n{shared_text}\nUpdate 0."
    )


def test_removes_boilerplate_shared_by_different_articles():
    articles = [prose(random.Random(seed), 40) for seed in range(8)] + ["Short."]
    site = [
        f"<article><p>{article}<p>Did you enjoy this? Tell a friend.</article>"
        for article in articles
    ]
    assert [
        main_text(page, infer_wrapper_from_pages(*site).to_json()) for page in site
    ] == articles


def test_preserves_text_in_rare_branches():
    site = [
        f"<p>Same on all pages.</p><p class='{name}'>Only about {name}.</p>"
        for name in "abcdefghijkl"
    ]
    wrapper = infer_wrapper_from_pages(*site)
    assert len(wrapper.children) == 13
    assert [main_text(page, wrapper.to_json()) for page in site] == [
        f"Only about {name}." for name in "abcdefghijkl"
    ]


def test_removes_boilerplate_from_all_layouts_of_host_with_many_branches(spark):
    rng = random.Random(0)
    class_names = [f"x{first}{second}" for first in "abcdefg" for second in "abcdefg"]
    rows = []
    for page_id, layout in enumerate(class_names[:30] * 3):
        article = prose(rng, 30)
        menu = "".join(f"<li class={name}>Link" for name in class_names)
        page = f"<div class={layout}><nav>{menu}</nav><article><p>{article}</p><div>Please log in.</div></article></div>"
        rows.append((page_id, None, page, article))
    pages_df = pages(spark, [row[:3] for row in rows])
    wrappers = infer_wrappers(pages_df)
    assert collect_sorted_rows(
        extract_main_text(pages_df, wrappers), "page_id", "text"
    ) == [(row[0], row[3]) for row in rows]
    assert wrappers.where("length(wrapper) > 1000").isEmpty()


@pytest.mark.parametrize("max_nodes", [8, 25])
def test_split_and_unsplit_wrappers_extract_same_text(spark, monkeypatch, max_nodes):
    monkeypatch.setattr(html_extraction, "_MAX_NODES", max_nodes)
    rng = random.Random(0)
    sites = {
        host: [generate_page(rng, host)[0] for _ in range(150)]
        for host in SITE_TEMPLATES
    }
    sites["soup.example"] += [None, "", sites["soup.example"][0]]
    sites["small.example"] = [
        f"<div>Please log in.</div><p>Story {number}." for number in (1, 2)
    ]
    # A branch missing from most of these pages determines whether they are treated as revisions of one article.
    short_pages = [
        f"<article><div>Please log in to read on.</div><p class={name}>On {name}.</article>"
        for name in "abcdefg"
    ]
    sites["revised.example"], sites["varied.example"] = short_pages, [
        *short_pages,
        f"<article><pre>{prose(rng, 200)}</article>",
    ]
    recrawled_pages = {
        host: [site[0], f"{site[1]}<dl><dd>A new part.</dl>"]
        for host, site in sites.items()
    }
    unsplit_wrappers = {
        host: infer_wrapper_from_pages(*site).to_json() for host, site in sites.items()
    }

    def build_page_rows(pages_by_host):
        return [
            (n, *row)
            for n, row in enumerate(
                (host, page) for host, site in pages_by_host.items() for page in site
            )
        ]

    wrappers = infer_wrappers(pages(spark, build_page_rows(sites)))
    assert not wrappers.where("branch is not null").isEmpty()
    assert all(
        Wrapper.from_json(row.wrapper).size() <= max_nodes
        for row in wrappers.collect()
        if row.wrapper
    )
    rows = build_page_rows(
        {host: sites[host] + recrawled_pages[host] for host in sites}
        | {"new.example": short_pages}
    )
    expected = [
        (page_id, main_text(page, unsplit_wrappers.get(host)))
        for page_id, host, page in rows
    ]
    assert (
        collect_sorted_rows(
            extract_main_text(pages(spark, rows), wrappers), "page_id", "text"
        )
        == expected
    )


def test_handles_multiple_sites_and_edge_case_rows(spark):
    rng = random.Random(0)
    rows = [
        (n, f"https://{host}/{n}", *generate_page(rng, host))
        for n, host in enumerate([*SITE_TEMPLATES] * 40)
    ]
    rows += [
        rows[0],
        (200, "HTTP://user@Soup.Example:80?x", *generate_page(rng, "soup.example")),
        (201, None, "<p>no url</p>", "no url"),
        (202, "https://soup.example/", None, ""),
        (None, "not a url", "", ""),
        (
            203,
            "https://long.example",
            "<p>long page" * 50_000,
            "\n".join(["long page"] * 50_000),
        ),
    ]
    result = extract_main_text(
        with_conflicting_columns(pages(spark, [row[:3] for row in rows]))
    )
    expected = [(page_id, url, text, len(text)) for page_id, url, _, text in rows]
    assert collect_sorted_rows(result) == sorted(
        expected, key=lambda row: -1 if row[0] is None else row[0]
    )
    assert main_text(rows[1][2]) != rows[1][3]


def test_wrappers_are_independent_of_partitioning(spark):
    rng = random.Random(1)
    rows = [
        (n, "https://soup.example/", generate_page(rng, "soup.example")[0])
        for n in range(200)
    ]
    assert collect_sorted_rows(
        infer_wrappers(pages(spark, rows, 1))
    ) == collect_sorted_rows(infer_wrappers(pages(spark, rows[::-1], 5)))


def test_empty_input_returns_no_rows(spark):
    assert extract_main_text(pages(spark, [])).collect() == []


def test_query_extracts_articles_from_sample_data(spark):
    def extract_article_text(page):
        blocks = re.split(
            "<[^>]*>", page.partition("<article>")[2].partition("</article>")[0]
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )

    folder = get_data_folder("sf0.01")
    sample = pq.read_table(f"{folder}/pages.parquet").to_pylist()
    expected = sorted(
        (page["page_id"], extract_article_text(page["html"])) for page in sample
    )
    assert (
        collect_sorted_rows(queries.page_main_texts(spark, folder), "page_id", "text")
        == expected
    )
