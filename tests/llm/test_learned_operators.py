"""Operators judged by accuracy or by their statistics."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from lakesync.llm import fingerprints, html, language, mixture


def test_languages_of_held_out_documents(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = language.fit(docs.where(~held_out))
    odd = spark.createDataFrame([(-1, None), (-2, "12 345 !!"), (-3, "Привет, как дела сегодня")], "doc_id bigint, text string")
    got = language.identify(docs.where(held_out).unionByName(odd, allowMissingColumns=True), model).collect()
    rows = [row for row in got if row.doc_id >= 0 and row.lang]
    assert np.mean([row.language.label == row.lang for row in rows]) > 0.97
    assert np.mean([row.language.rejected for row in rows]) < 0.005
    strange = {row.doc_id: row.language for row in got if row.doc_id < 0}
    assert strange[-1].label == strange[-2].label == "und" and all(x.rejected for x in strange.values())


@pytest.mark.parametrize("left_out", ["de", "en", "es", "fr"])
def test_languages_left_out_of_training_are_rejected(spark, data_root, left_out):
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet").where("text IS NOT NULL AND lang IS NOT NULL")
    model = language.fit(docs.where(F.col("lang") != left_out))
    found = language.identify(docs.where("doc_id % 5 = 0"), model).groupBy((F.col("lang") == left_out).alias("strange"))
    rejected = {row.strange: row.share for row in found.agg(F.avg(F.col("language.rejected").cast("int")).alias("share")).collect()}
    assert rejected[True] >= 0.5 and rejected[False] <= 0.02


def test_texts_in_two_known_languages_stay(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet").where("length(text) > 600 AND lang IS NOT NULL")
    model = language.fit(docs)
    halves = [[row.text[:600] for row in docs.where(F.col("lang") == lang).limit(60).collect()] for lang in ("en", "de", "fr", "es")]
    mixed = spark.createDataFrame([(f"{a} {b}",) for k in range(4) for a, b in zip(halves[k], halves[k - 1])], "text string")
    assert language.identify(mixed, model).where("language.rejected").count() <= 1


def test_only_letters_make_a_text(spark, documents):
    model = language.train(["the cat"] * 20 + ["le chat"] * 20, ["en"] * 20 + ["fr"] * 20, epochs=1)
    got = language.identify(documents(["½ ² Ⅷ _", "", None, "é", "9a"]), model).orderBy("doc_id").collect()
    assert [row.language.label == "und" for row in got] == [True, True, True, False, False]


def test_without_labels_every_text_is_rejected(documents):
    docs = documents(["some text", None]).withColumn("lang", F.lit(None).cast("string"))
    for labelled in (docs, docs.limit(0)):
        got = language.identify(docs, language.fit(labelled)).collect()
        assert [tuple(row.language) for row in got] == [("und", 0.0, True)] * 2


PAGE = (
    '<html class="has-sidebar"><head><title>t</title></head><body><nav><a>Menu</a></nav><div class="cookie-notice">Cookies</div>'
    '<{tag}><h1>Head &amp; tail</h1><p>One<br>two\n  three<p><b>Four</b> five<script>var x="</p>";</script></{tag}>'
    '<div id="comments"><p>Reader says</p></div><form>Sign up</form><footer>End</footer></body></html>'
)


@pytest.mark.parametrize("tag", ["article", 'div class="post-17"'])
def test_main_text_of_pages(spark, tag):
    page = PAGE.replace("{tag}", tag, 1).replace("{tag}", tag.split()[0])
    rows = [(1, "https://a.example/1", page), (2, None, page), (3, "no url", None), (4, "https://a.example/2", ""), (5, "https://a.example/3", "loose <b>text")]
    got = html.extract_text(spark.createDataFrame(rows, "page bigint, url string, html string")).collect()
    body = "Head & tail\nOne two three\nFour five"
    assert {row.page: row.text for row in got} == {1: body, 2: body, 3: "", 4: "", 5: "loose text"}


def own_text(page):
    return html.main_text(html.read_blocks(page))


@pytest.mark.parametrize("start", ["<body>", "", "<body><main>"])
def test_pages_may_leave_their_head_open(start):
    page = f"<html><head><meta charset=utf-8><title>t</title><style>p{{}}</style><script>x()</script>{start}<h1>Head</h1><p>One two"
    assert own_text(page) == ["Head", "One two"]


@pytest.mark.parametrize(
    "wrapper",
    [
        '<div class="content-sidebar-wrap"><main>{}</main><aside>Aside</aside></div>',
        '<div class="page-with-sidebar">{}<div class="sidebar">About us</div></div>',
        '<div id="social-page"><div class="share-wrap"><article>{}</article></div><div class="related"><article>Other</article></div></div>',
        '<div class="post">{}</div><div id="comments"><article>Reader says</article><p>' + "Long reply " * 90 + "</p></div>",
    ],
)
def test_marked_layout_keeps_its_article(wrapper):
    assert own_text(f"<body><nav>Menu</nav>{wrapper.format('<h1>Head</h1><p>One two three four five six</p>')}") == ["Head", "One two three four five six"]


def test_headline_and_lead_belong_to_the_text():
    menu, end = '<div class="top"><a>Home</a> <a>News</a></div>', '<div class="bottom">&copy; 2024 Site</div>'
    page = f'<body>{menu}<div class="post"><h1><a>Head</a></h1><p>Lead</p><div class="entry"><p>{"word " * 99}</p></div></div>{end}'
    assert own_text(page) == ["Head", "Lead", ("word " * 99).strip()]


@pytest.mark.parametrize("page, text", [
    ('<form id="page"><div class="top"><a>Home</a></div><div class="text"><h2>Head</h2><p>One two three four</p></div><input></form>', ["Head", "One two three four"]),
    ('<form><article><h1>Head</h1><p>One two</p><form class="signup">Your address</form></article></form>', ["Head", "One two"]),
    ('<div class="post"><header><h1>Head</h1></header><p>One two three</p></div>', ["Head", "One two three"]),
    ('<header><h1>Site</h1></header><div class="post"><h1>Head</h1><p>One two three</p></div>', ["Head", "One two three"]),
    ('<div id="all"><header><h1>Site</h1></header><div class="post"><h2>Head</h2><p>One two</p></div></div>', ["Head", "One two"]),
    ('<article><h1>Head</h1><p class="share-price">Up five</p><section class="social-history"><p>Long ago</p></section>'
     '<div class="share-buttons">Tell others</div><div class="related-posts">More</div><div id="ad-7">Buy</div></article>', ["Head", "Up five", "Long ago"]),
])
def test_layout_that_looks_like_something_else(page, text):
    assert own_text(f"<body>{page}</body>") == text


def test_pages_unlike_their_host_keep_their_text(spark):
    usual = '<body><div class="post"><h1>Head</h1><p>Usual text</p></div>'
    other = '<body><div class="post">Teaser</div><div class="story"><h1>Story</h1><p>Other text of this page</p></div>'
    teaser = "<body><article>Teaser</article><div><h1>Story</h1><p>Other text of this page</p></div>"
    rows = [(k, "https://a.example/", page) for k, page in enumerate([usual, usual, usual, other, teaser])]
    got = html.extract_text(spark.createDataFrame(rows, "page int, url string, html string")).collect()
    whole = "Teaser\nStory\nOther text of this page"
    assert [row.text for row in sorted(got)] == ["Head\nUsual text"] * 3 + [whole] * 2


def test_poisson_counts_have_the_right_mean_and_variance(spark):
    for mean in (0.3, 2.0, 25.0):
        row = spark.range(20_000).select(mixture.poisson(F.lit(mean), F.col("id")).alias("n")).agg(F.avg("n"), F.variance("n")).first()
        assert row[0] == pytest.approx(mean, rel=0.05) and row[1] == pytest.approx(mean, rel=0.08)


def test_mixture_reaches_target_weights(documents):
    docs = documents(["x" * 50] * 3000).withColumn("source", F.when(F.col("doc_id") % 10 == 0, "small").when(F.col("doc_id") % 10 == 1, None).otherwise("large"))
    got = mixture.mix_sources(docs, {"small": 3, "large": 1}).groupBy("source").count().collect()
    count = {row.source: row["count"] for row in got}
    assert None not in count and count["small"] / sum(count.values()) == pytest.approx(0.75, abs=0.04)
    assert mixture.mix_sources(docs.where("doc_id < 0")).count() == 0


def test_fingerprint_search_misses_nothing(spark):
    rng = random.Random(3)
    base = [rng.getrandbits(128) for _ in range(40)]
    values = base + [value ^ sum(1 << bit for bit in rng.sample(range(128), flips)) for value in base for flips in (1, 3, 4)]
    table = spark.createDataFrame([(f"{value:032x}",) for value in [*values, values[0]]] + [(None,)], "fingerprint string")
    got = {(row.query, row.found): row.distance for row in fingerprints.within_radius(table, table, 3).collect()}
    near = {(f"{a:032x}", f"{b:032x}"): (a ^ b).bit_count() for a in values for b in values if (a ^ b).bit_count() <= 3}
    assert got == near


def test_search_finds_near_copies_of_short_texts(documents):
    rng = random.Random(8)
    made = []
    for _ in range(200):
        words = [f"w{rng.randrange(5000)}" for _ in range(102)]
        made.append(" ".join(words))
        words[rng.randrange(2, 100)] = "changed"
        made.append(" ".join(words))
    table = fingerprints.with_fingerprints(documents(made), fingerprint="text").select("doc_id", "fingerprint")
    got = {row.query: row.n for row in fingerprints.count_within_radius(table.where("doc_id % 2 = 0"), table.unionByName(table)).collect()}
    assert len(got) == 200 and set(got.values()) <= {2, 4}
    assert sum(n == 4 for n in got.values()) >= 0.93 * 200
    pairs = fingerprints.within_radius(table, table).where("query < found").collect()
    assert len(pairs) == len(set(pairs)) == sum(n == 4 for n in got.values())


def test_likeness_falls_with_edits(documents):
    words = [f"word{k}" for k in range(300)]
    made = [" ".join(words), " ".join(words[:270] + words[:30]), " ".join(reversed(words)), "", None]
    got = {row.doc_id: row.print for row in fingerprints.with_fingerprints(documents(made), print="text").collect()}
    spark = documents(["x"]).sparkSession
    pairs = spark.createDataFrame([(k, got[0], got[k]) for k in range(4)], "k int, a string, b string")
    like = {row.k: row.like for row in pairs.select("k", fingerprints.likeness(F.col("a"), F.col("b")).alias("like")).collect()}
    assert like[0] == 1 and 0.6 < like[1] < 1 and like[2] < 0.5 and like[3] == 0 and got[3] == got[4]
    assert re.fullmatch("[0-9a-f]{32}", got[0])
