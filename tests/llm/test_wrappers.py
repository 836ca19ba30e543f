import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id

from fraudsieve.llm import html_trees, wrappers
from fraudsieve.llm.html_trees import match_trees, parse
from fraudsieve.runtime import create_local_df
from tests.llm import made_up

SCHEMA = "page_id long, url string, html string"


def make_article(seed):
    return [
        made_up.generate_text(seed * 10 + line, 5 + 9 * line)
        for line in range(2 + seed % 3)
    ]


def make_non_semantic_page(seed, article):
    """Build a synthetic page with no semantic layout tags or descriptive class names."""
    title, *paragraphs = article
    return f"""<html><body><div class="k1">Welcome to our site, the finest of its kind</div>
        <div class="k{seed}x">{["Buy shoes", "Buy hats"][seed % 2]} from our friends</div>
        <div class="c"><h2>{title}</h2><p>{"<p>".join(paragraphs)}</p><div>Tell your friends about this</div></div>
        <div>All rights reserved</div></body></html>"""


def extract_text_by_page(spark, rows):
    extracted = wrappers.extract_main_text(
        create_local_df(spark, rows, SCHEMA).repartition(3)
    ).collect()
    assert all(row.n_chars == len(row.text) for row in extracted)
    return {row.page_id: row.text for row in extracted}


def test_learns_template_without_semantic_markup(spark):
    articles = {seed: make_article(seed if seed < 8 else 1) for seed in range(30)}
    rows = [
        (
            seed,
            f"https://Plain.example:80/{seed}",
            make_non_semantic_page(seed, article),
        )
        for seed, article in articles.items()
    ]
    rows[5] = (
        5,
        rows[5][1],
        rows[5][2].replace("<body>", "<body><ul><li><a href=/>One more menu</a></ul>"),
    )
    actual = extract_text_by_page(
        spark, [*rows, (99, "http://other.example/", rows[0][2])]
    )
    assert "Welcome to our site" in actual.pop(99)
    assert actual == {seed: "\n".join(article) for seed, article in articles.items()}


def test_learns_template_on_hosts_with_large_layouts(spark):
    def make_page(seed):
        table = f"<table>{'<tr><td><td>' * (2000 + seed)}</table>"
        return make_non_semantic_page(seed, make_article(seed)).replace(
            "<body>", f"<body>{table}"
        )

    hosts = {0: "large.example", 100: "mixed.example"}
    rows = [
        (offset + seed, f"//{host}/{seed}", make_page(seed))
        for offset, host in hosts.items()
        for seed in range(6)
    ]
    actual = extract_text_by_page(
        spark, [*rows, (999, "//mixed.example/missing", "<pre>Not found</pre>")]
    )
    assert actual.pop(999) == "Not found"
    assert actual == {
        page_id: "\n".join(make_article(page_id % 100)) for page_id, _, _ in rows
    }


def test_near_duplicate_pages_keep_article_and_drop_repeated_notice(spark):
    def make_page(seed):
        return f"<title>Big news - Site</title><article><h1>Big news</h1><p>{made_up.generate_text(seed, 30)}<div>Join us</div>"

    actual = extract_text_by_page(
        spark, [(seed, "http://news.example/", make_page(seed)) for seed in range(4)]
    )
    assert actual == {
        seed: f"Big news\n{made_up.generate_text(seed, 30)}" for seed in range(4)
    }


@pytest.mark.parametrize("fetches", [2, 9])
def test_refetched_article_is_not_treated_as_template(spark, fetches):
    article = make_article(2)
    rows = [
        (
            day,
            "//a.example/",
            f"<div>Fetched on day {day}</div><p>{'<p>'.join(article)}",
        )
        for day in range(fetches)
    ]
    assert extract_text_by_page(spark, rows) == {
        day: "\n".join([f"Fetched on day {day}", *article]) for day in range(fetches)
    }


def test_induces_separate_wrapper_per_layout_on_same_host(spark):
    listings = [
        f"<table><tr><td>{made_up.generate_text(seed, 9)}<td>{made_up.generate_text(-seed, 9)}"
        for seed in range(1, 31)
    ]
    pages = [
        make_non_semantic_page(seed, make_article(seed)) for seed in range(20)
    ] + listings
    actual = extract_text_by_page(
        spark,
        [
            (page_id, f"//mixed.example/{page_id}", page)
            for page_id, page in enumerate(pages)
        ],
    )
    assert [actual[seed] for seed in range(20)] == [
        "\n".join(make_article(seed)) for seed in range(20)
    ]


def test_induced_body_overrides_misleading_markup(spark):
    def make_page(seed):
        article_html = f'<div class="acme-sidebar-layout"><p>{"<p>".join(make_article(seed))}</div>'
        return f"<article>Today: {made_up.generate_text(seed, 2)}</article>{article_html}<div>{made_up.generate_text(0, 99)}</div>"

    assert wrappers.main_text(parse(make_page(0)), set()).startswith("Today")
    actual = extract_text_by_page(
        spark, [(seed, "//odd.example/", make_page(seed)) for seed in range(6)]
    )
    assert actual == {seed: "\n".join(make_article(seed)) for seed in range(6)}


def test_extracts_text_from_multi_article_host_without_markup_hints(
    spark, data_dir, monkeypatch
):
    pages = pq.read_table(f"{data_dir}/pages.parquet").to_pylist()
    articles = {
        page["page_id"]: wrappers.main_text(parse(page["html"]), set())
        for page in pages
    }
    non_semantic_html = [
        re.sub("<(/?)(article|nav|footer)", r"<\1div", page["html"]) for page in pages
    ]
    monkeypatch.setattr(html_trees, "FURNITURE_WORDS", frozenset())
    actual = extract_text_by_page(
        spark,
        [
            (page["page_id"], "//one.example/", html)
            for page, html in zip(pages, non_semantic_html)
        ],
    )
    long_articles = {
        page_id: text for page_id, text in articles.items() if len(text) > 1000
    }
    assert (
        len(long_articles) > len(pages) / 3 and long_articles.items() <= actual.items()
    )


def brute_force_induction(html_pages):
    """Return the reference shape, template slots and body slot for pages with one layout and distinct articles."""
    pages = list(map(parse, html_pages))
    texts_by_slot = defaultdict(list)
    shape_counts = Counter(page.shape() for page in pages)
    reference = max(
        shape_counts, key=lambda shape: (shape_counts[shape], len(shape), shape)
    )
    for page in pages:
        for node, slot in match_trees(page.shape(), reference).items():
            texts_by_slot[slot] += filter(
                None,
                ["".join(block.text for block in page.blocks if block.node == node)],
            )
    template = sorted(
        slot
        for slot, texts in texts_by_slot.items()
        if len(texts) >= 3 and len(set(texts)) <= len(texts) / 2
    )
    return (
        reference,
        template,
        max(
            set(texts_by_slot) - set(template),
            key=lambda slot: len("".join(texts_by_slot[slot])),
        ),
    )


def test_wrappers_match_brute_force_induction_including_shape_ties(spark):
    suffixes_by_host = {
        "a": [""],
        "b": ["", "<h3>Extra</h3>"],
        "c": ["<h3>A</h3>", "<h4>B</h4>"],
        "d": ["", "", "<pre>x</pre>"],
    }
    pages_by_host = {
        host: [
            make_non_semantic_page(seed, make_article(seed))
            + suffixes[seed % len(suffixes)]
            for seed in range(6)
        ]
        for host, suffixes in suffixes_by_host.items()
    }
    rows = [
        (None, f"//{host}/", page)
        for host, pages in pages_by_host.items()
        for page in pages
    ]
    induced = (
        wrappers.induce_wrappers(create_local_df(spark, rows, SCHEMA).repartition(3))
        .drop("layout")
        .collect()
    )
    assert sorted(induced) == [
        (host, *brute_force_induction(pages)) for host, pages in pages_by_host.items()
    ]


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        (
            "<p>a <b>b</b>c &amp;amp; &lt;p&gt; &#233;&#x1F600;&nbsp;\n d<p> <p>e<br>f",
            "a bc &amp; <p> é😀 d\ne\nf",
        ),
        (
            '<script>x="</p><p>no"</script><style>p{}</style><!-- <p>no --><p title="a>b">1 < 2',
            "1 < 2",
        ),
        (
            "<header>no</header><main><article><header><h1>a</h1></header>b<footer>no</footer></article>no",
            "a\nb",
        ),
        (
            '<article>a<div id="comments"><article>no no no</article></div><aside>no</aside><form>no</form>b',
            "a\nb",
        ),
        (
            '<div class="cookie-notice">no</div><p>a<span class="ad">no<span>no</span>no</span>b<p hidden>no',
            "ab",
        ),
        (
            '<form><div class="with-sidebar"><h1>a</h1><p>b</p></div><select><option>no</select></form>',
            "a\nb",
        ),
        (
            '<ul><li><a href="/">no</a><li><a href="/">no</a></ul><p>see <a href="/">this</a> page',
            "see this page",
        ),
        ("<table><tr><td>a<td>b<tr><td>c</table></div></p>d<div><p>e", "a\nb\nc\nd\ne"),
        ("<div>" * 5000 + "deep" + "</div>" * 5000 + "<p>after", "deep\nafter"),
        ("a" + '<a x="' * 50_000, "a"),
        (
            f"<title>&#{'9' * 5000};</title><p>&#{'0' * 5000}65;&#{'1' * 5000};&#{'0' * 5000};",
            "A\ufffd\ufffd",
        ),
        (
            '<article><p>a<section id="related-work">b</section><section id="binary-search">c</section>',
            "a\nb\nc",
        ),
        (
            '<p>a <span class="hljs-comment"># b</span><pre><span class="comment"># c</span></pre>',
            "a # b\n# c",
        ),
        (
            '<div class="post category-social"><p>a story</div><div class="acme-social">no</div>',
            "a story",
        ),
        ('<p>a</p><div id="disqus_thread"><p>no no no</div>', "a"),
        (
            "<main><article><h1>a</h1>b</article><article>c</article><article><h2><a href=/>no</a></h2>no",
            "a\nb\nc",
        ),
        (
            '<p>a long paragraph<p><a href="/">its source</a>',
            "a long paragraph\nits source",
        ),
        ("<div><article>a</article></div><div><article>b</article></div>", "a"),
    ],
    ids=range(18),
)
def test_single_page_falls_back_to_markup_heuristics(markup, text):
    assert wrappers.main_text(parse(markup), set()) == text


def test_markup_heuristics_and_tree_matching_handle_deep_nesting():
    nested_divs = "<div>" * 3000
    page = parse(
        f'{nested_divs}<nav>no</nav><p>no</p><article><p>a</p><div class="comments">no</div></article><footer>no'
    )
    assert wrappers.main_text(page, set()) == "a"
    node_mapping = match_trees(
        parse(f"{nested_divs}<h1></h1><p>").shape(), parse(f"{nested_divs}<p>").shape()
    )
    assert node_mapping == {node: node for node in range(3001)} | {3002: 3001}


def test_tree_matching_preserves_order_and_prefers_larger_subtree():
    reference = parse(
        "<div><h1></h1></div><div><ul><li></ul><pre></pre></div><footer></footer>"
    ).shape()
    page = parse(
        "<footer></footer><div><ul><li><li></ul><h2></h2><pre></pre></div>"
    ).shape()
    assert match_trees(page, reference) == {0: 0, 2: 3, 3: 4, 4: 5, 6: 6}


@pytest.mark.parametrize("url", [None, "http://busy.example/"])
def test_pages_with_same_url_do_not_skew_partitions(spark, url):
    pages_df = create_local_df(
        spark, [(page_id, url, "<p>a") for page_id in range(400)], SCHEMA
    ).hint("merge")
    schema = "host string, layout long, reference string, template array<int>, body int"
    wrappers_df = create_local_df(
        spark, [("busy.example", 0, "-1:body", [0], None)], schema
    )
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        partition_ids_df = wrappers.extract_main_text(pages_df, wrappers_df).select(
            spark_partition_id().alias("task")
        )
        partition_sizes = [
            row["count"] for row in partition_ids_df.groupBy("task").count().collect()
        ]
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sum(partition_sizes) == 400 and max(partition_sizes) < 250


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    paragraphs = [made_up.generate_text(line, 10) for line in range(20_000)]
    rows = [
        (1, None, "<p>a"),
        (1, None, "<p>a"),
        (None, "not a url", "b"),
        (2, "//h/", "<p>".join(paragraphs)),
    ]
    rows += [(3, "//h/", None), (4, "//h/", ""), (5, "//h/", "<nav>no")]
    pages_df = made_up.with_conflicting_columns(
        create_local_df(spark, rows, SCHEMA), "text", "host", "template"
    )
    actual = wrappers.extract_main_text(pages_df).collect()
    texts = ["a", "a", "b", "\n".join(paragraphs), "", "", ""]
    expected = [
        (*row[:2], text, *pages_df.columns[4:], len(text))
        for row, text in zip(rows, texts)
    ]
    assert made_up.to_sorted_tuples(actual) == made_up.to_sorted_tuples(expected)
    assert extract_text_by_page(spark, []) == {}
