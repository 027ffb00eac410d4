"""Test that extraction removes boilerplate and preserves article text. All pages are synthetic."""

import html
import re
from collections import defaultdict

import pyarrow as pa
import pytest

from ratinglab.llm import jobs
from ratinglab.llm.html_extraction import (
    TemplateSettings,
    extract_main_text,
    detect_site_templates,
)
from ratinglab.llm.kernels.main_text import main_texts, subtree_hashes
from tests.llm.corpora import collect_sorted_by_id, generate_text

PAGE_SCHEMA = "page_id BIGINT, url STRING, html STRING"
LONG_TEXT = generate_text(0, 100_000)
SINGLE_PAGE_CASES = {
    None: "",
    "": "",
    "just  text < 3 &amp; more": "just text < 3 & more",
    "<p>a <b>b</b>c<br>d&nbsp;\n e<p>&lt;f&gt; &#233;&#x1F600;": "a bc\nd e\n<f> é\U0001f600",
    '<title>t</title><p title="a>b">x<script>"</p>"</script>y<!-- <p>z --></p><style>s': "xy",
    "<UL><LI>one<LI>two</UL><table><tr><td>a<td>b<tr><td>c</table></div></p>": "one\ntwo\na\nb\nc",
    "<header><h1>Site</h1></header><nav>m</nav><div class='has-sidebar'><main><article><header>"
    "<h1>Title</h1></header><p>Body with <a href=/x>a link</a> in it.</p><div class='ad-slot'>buy"
    "</div><form><p>mail</p></form></article><section id=comments><article>me too</article>"
    "</section></main><aside>side</aside></div><p>loose</p>": "Title\nBody with a link in it.",
    "<div class=with-sidebar><article><p>Body<article>A reply</article></article></div>": "Body",
    "<div><div class=post-header><h1>Title</h1></div><p>Body</div><div>More": "Title\nBody",
    "<div><section><h2>A</h2>one</section><section><h2>B</h2>two</section></div>": "A\none\nB\ntwo",
    "<p>a <svg><text>icon</text></svg> b <label>c</label><meta itemprop=x> d<input> e": "a b c d e",
    "<svg/><p>kept</p><svg><svg></svg><text>drawn</text></svg>"
    + "<svg>" * 5000: "kept",
    "<header><h2>Site</h2></header><article><header><h2>Title</h2></header><p>Body</p>"
    "<h3 class=part-header>Part</h3><p>End<footer><h4>Tags</h4></footer>": "Title\nBody\nPart\nEnd",
    f"<p>&#{'9' * 5000}; &#{'0' * 5000}65;": "\ufffd A",
    "<form><div class=menu>m</div><div class=sidebar><h2>T</h2><p>All of it": "T\nAll of it",
    "<div>" * 5000 + "deep": "deep",
    f"<p>{LONG_TEXT}</p><p unfinished='": LONG_TEXT,
}


def generate_page(seed, paragraphs):
    """Generate a page with no markup cues that distinguish the article from boilerplate."""
    body = "".join(f"<p>{text}</p>" for text in paragraphs[1:])
    replies = "".join(
        f"<div class=k7>{generate_text(seed + n, 12)}</div>"
        for n in range(1 + seed % 3)
    )
    return (
        f"<div class=k1>We use small files to remember you. {generate_text(-1, 300)}</div>"
        f"<div class=k2><div class=kx>{generate_text(seed + 500, 9)}</div>"
        f"<div class=ky><h1>{paragraphs[0]}</h1>{body}<p>Tell a friend.</p></div>"
        f"<div class=kz>{replies}</div></div>"
    )


def generate_article(seed):
    return [generate_text(1000 * seed + n + 7, 30) for n in range(3 + seed % 4)]


def texts_of(spark, rows, settings=TemplateSettings()):
    pages_df = spark.createDataFrame(
        [(n, *row) for n, row in enumerate(rows)], PAGE_SCHEMA
    )
    extracted_rows = collect_sorted_by_id(
        extract_main_text(pages_df, settings), "page_id"
    )
    assert [row.n_chars for row in extracted_rows] == [
        len(row.text) for row in extracted_rows
    ]
    return [row.text for row in extracted_rows]


def reference_template(pages):
    """Compute one host's common and fixed subtree hashes page by page, without Spark."""
    articles_by_subtree = defaultdict(set)
    for row in subtree_hashes(pa.array(pages), use_cues=True).to_pylist():
        for subtree in row["subtrees"]:
            articles_by_subtree[subtree].add(row["article"])
    n_pages = len(set().union(*articles_by_subtree.values()))
    return [
        sorted(
            subtree
            for subtree, articles in articles_by_subtree.items()
            if len(articles) >= max(3, min_fraction * n_pages)
        )
        for min_fraction in (0.2, 0.8)
    ]


# In each layout, {0} to {3} are placeholders for the article. {ad} and {reply} vary by page.
BODY_TEMPLATE = "<p>{1}</p><p>{2}</p><p>{3}</p>"
LAYOUTS = {
    "tagged post": "<header><h1>Site</h1></header>"
    f'<main><article class="post tag-social"><h2>{{0}}</h2>{BODY_TEMPLATE}</article></main>',
    "wrapper named after the sidebar": "<div id=top><h1>Site</h1></div>"
    f'<div class="content has-sidebar"><h2>{{0}}</h2>{BODY_TEMPLATE}</div><div class=k><p>{{ad}}</p></div>',
    "teaser": "<article><h2>Next: {0}</h2><p>{ad}</p></article>"
    f"<div><h1>{{0}}</h1>{BODY_TEMPLATE}</div>",
    "teaser of the same rank": "<article><h2>Next: {0}</h2><p>{ad}</p></article>"
    f"<div><h2>{{0}}</h2>{BODY_TEMPLATE}</div>",
    "related work": "<article><h1>{0}</h1><p>{1}</p>"
    "<section id=related-work><h2>{2}</h2><p>{3}</p></section></article>",
    "table and quotation": "<article><h1>{0}</h1><p>{1}</p><div class=wide><table><tr><td>{2}"
    "</table></div><div class=pull><blockquote>{3}</blockquote></div></article>",
    "bare boxes within": "<article><h1>{0}</h1><p>{1}</p><div class=kx>{ad}</div><p>{2}</p>"
    "<p>{3}</p><div class=kz><div>{reply}</div><div>{ad}</div></div></article>",
    "boxes of paragraphs within": "<article><h1>{0}</h1><p>{1}</p><div class=kx><p>{ad}</p></div>"
    "<p>{2}</p><p>{3}</p><div class=kz><h3>Your say</h3><p>{reply}</p><p>{ad}</p></div></article>",
    "long replies beside": f"<div class=ky><h1>{{0}}</h1>{BODY_TEMPLATE}</div>"
    "<div class=kz><p>{reply}</p><p>{ad}</p></div>",
    "byline in the head": "<div class=top><h1>{0}</h1><div class=by>By {ad}</div></div>"
    f"<div class=text>{BODY_TEMPLATE}</div>",
}


def generate_site(layout):
    """Generate twelve pages with the given layout, along with their expected article texts."""
    articles = [
        [f"Title {n}", *(generate_text(10 * n + i, 40) for i in range(3))]
        for n in range(12)
    ]
    pages = [
        layout.format(
            *parts, ad=generate_text(900 + n, 15), reply=generate_text(800 + n, 900)
        )
        for n, parts in enumerate(articles)
    ]
    return pages, ["\n".join(parts) for parts in articles]


@pytest.mark.parametrize("use_cues", [True, False])
@pytest.mark.parametrize("name", LAYOUTS)
def test_site_template_isolates_article_in_every_layout(name, use_cues):
    pages, articles = generate_site(LAYOUTS[name])
    common_hashes, fixed_hashes = (
        pa.array([hashes] * len(pages)) for hashes in reference_template(pages)
    )
    extracted_texts = main_texts(
        pa.array(pages), common_hashes, fixed_hashes, use_cues
    ).field("text")
    assert extracted_texts.to_pylist() == articles


@pytest.mark.parametrize("name", LAYOUTS)
def test_preserves_full_article_without_template(name):
    pages, articles = generate_site(LAYOUTS[name])
    extracted_texts = main_texts(
        pa.array(pages), pa.nulls(12), pa.nulls(12), use_cues=True
    ).field("text")
    for text, expected in zip(extracted_texts.to_pylist(), articles, strict=True):
        assert set(expected.split("\n")) <= set(text.split("\n"))


def test_job_computes_and_relies_on_per_host_subtree_counts(spark, tmp_path):
    sites = {
        f"s{site_id}.test": generate_site(layout)
        for site_id, layout in enumerate(LAYOUTS.values())
    }
    rows = [
        (f"http://{host}/", page)
        for host, (site_pages, _) in sites.items()
        for page in site_pages
    ]
    pages_df = spark.createDataFrame(
        [(n, *row) for n, row in enumerate(rows)], PAGE_SCHEMA
    )
    templates_by_host = {
        row.host: list(map(sorted, row[1:]))
        for row in detect_site_templates(pages_df).collect()
    }
    assert templates_by_host == {
        host: reference_template(site_pages) for host, (site_pages, _) in sites.items()
    }

    pages_df.write.parquet(str(tmp_path / "pages.parquet"))
    articles = [
        article for _, site_articles in sites.values() for article in site_articles
    ]
    assert [
        row.text
        for row in collect_sorted_by_id(
            jobs.extract_page_texts(spark, tmp_path), "page_id"
        )
    ] == articles
    assert texts_of(spark, rows, TemplateSettings(min_pages=13)) != articles


def test_pages_without_url_fall_back_to_markup_cues(spark):
    assert texts_of(spark, [(None, page) for page in SINGLE_PAGE_CASES]) == list(
        SINGLE_PAGE_CASES.values()
    )


@pytest.mark.parametrize("use_cues", [True, False])
def test_removes_boilerplate_but_preserves_frequent_quotation(
    spark, both_paths, use_cues
):
    articles = [
        generate_article(seed) + ["An often quoted line."] * (seed % 2)
        for seed in range(12)
    ]
    rows = [
        (f"http://a.test/{n}", generate_page(n, article))
        for n, article in enumerate(articles)
    ]
    assert texts_of(spark, rows, TemplateSettings(use_cues=use_cues)) == [
        "\n".join(article) for article in articles
    ]


def test_extracts_short_article_from_site_content_container(spark):
    rows = [
        (f"http://a.test/{n}", generate_page(n, generate_article(n))) for n in range(6)
    ]
    rows.append(("http://a.test/brief", generate_page(8, ["In brief", "It is true."])))
    assert texts_of(spark, rows)[-1] == "In brief\nIt is true."


def generate_split_page(paragraphs, markup="<p>{}</p>"):
    """Generate a page with the headline and lead in one container and the body in its sibling."""
    headline, lead, *body = paragraphs
    body = "".join(map(markup.format, body))
    return f"<div class=top><h1>{headline}</h1><p>{lead}</p></div><div class=text>{body}</div>"


@pytest.mark.parametrize("use_cues", [True, False])
def test_preserves_body_in_sibling_container(spark, use_cues):
    rows, articles = [], []
    for site_id, markup in enumerate(
        ["<p>{}</p>", "<div>{}</div>", "{}<br>", "<div><p>{}</p></div>"]
    ):
        for n in range(9):
            body = [generate_text(100 * n + i, 70) for i in range(2 if n < 7 else 30)]
            articles.append([f"Title {n}", generate_text(5000 + n, 45), *body])
            ad_html = f"<div class=kx>{generate_text(6000 + n, 9)}</div>" if n else ""
            url = f"http://s{site_id}.test/{n}" if n else None
            rows.append(
                (url, ad_html + generate_split_page(articles[-1], markup) + ad_html)
            )
    assert texts_of(spark, rows, TemplateSettings(use_cues=use_cues)) == [
        "\n".join(article) for article in articles
    ]


def test_preserves_body_shorter_than_lead_or_split_across_containers(spark):
    short_articles = [
        [f"Title {n}", generate_text(n, 60), generate_text(50 + n, 10)]
        for n in range(6)
    ]
    long_articles = [
        [*generate_article(n), generate_text(70 + n, 80), generate_text(90 + n, 10)]
        for n in range(6)
    ]
    rows = [
        (f"http://a.test/{n}", generate_split_page(article))
        for n, article in enumerate(short_articles)
    ]
    rows += [
        (
            f"http://b.test/{n}",
            f"{generate_split_page(article[:-1])}<div class=rest><p>{article[-1]}</p></div>",
        )
        for n, article in enumerate(long_articles)
    ]
    assert texts_of(spark, rows) == [
        "\n".join(article) for article in short_articles + long_articles
    ]


def test_templates_are_scoped_per_host(spark):
    rows = [
        (f"http://A.test/{n}", generate_page(n, generate_article(n))) for n in range(5)
    ]
    rows.append(("http://b.test/", generate_page(9, generate_article(9))))
    assert texts_of(spark, rows)[-1] == "\n".join(
        [*generate_article(9), "Tell a friend."]
    )
    pages_df = spark.createDataFrame([(0, *row) for row in rows], PAGE_SCHEMA)
    assert [row.host for row in detect_site_templates(pages_df).collect()] == ["a.test"]


def test_duplicate_and_near_duplicate_articles_are_not_boilerplate(spark):
    duplicates = [
        (f"http://a.test/{n}", generate_page(n, generate_article(3))) for n in range(6)
    ]
    near_duplicates = [
        (f"http://b.test/{n}", generate_page(n, [*generate_article(3), f"Edition {n}"]))
        for n in range(6)
    ]
    for text in texts_of(spark, duplicates + near_duplicates):
        assert text.startswith("\n".join(generate_article(3)))


def test_job_extracts_article_from_every_stored_page(spark, medium_dir):
    pages_df = spark.read.parquet(f"{medium_dir}/pages.parquet")
    extracted_rows = collect_sorted_by_id(
        jobs.extract_page_texts(spark, medium_dir), "page_id"
    )
    for page, row in zip(
        collect_sorted_by_id(pages_df, "page_id"), extracted_rows, strict=True
    ):
        article_html = re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article_html)
        )
        assert row.text == "\n".join(filter(None, blocks))
