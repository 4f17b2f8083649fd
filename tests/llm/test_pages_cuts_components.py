"""Page text, fill-in-the-middle cuts and whitened embeddings against brute force.  All pages and texts are made up."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pytest

from tabml.llm import infill, page_text, whitening

TEXTS = ["one two, three", None, "", "x", "naïve \U0001f600 ok", "holds <S> itself", "a" * 3000 + "! " * 500, "tab\tand\nline " * 40]


def test_a_rank_index_is_exact_on_any_rising_offsets():
    rng = np.random.default_rng(1)
    for steps in (np.ones(5000, int), rng.integers(1, 9, 5000), rng.choice([1, 900], 3000), rng.zipf(1.3, 3000) % 10**6 + 1):
        offsets = np.concatenate(([0], np.cumsum(steps)))
        index = infill.RankIndex(offsets)
        assert index.offset(*range(len(offsets))) == offsets.tolist()
        assert len(index.starts) < len(offsets) / 2 or steps.max() > 100
    assert infill.RankIndex(np.zeros(1, int)).offset(0) == [0]


def cut_by_hand(text, key):
    tokens = re.findall("[A-Za-z]+|[^A-Za-z]", text)
    h = hashlib.sha256(f"1:{key}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(h[i:i + 8], 16) for i in range(0, 32, 8))
    if not text or re.search("<[PSM]>", text) or h3 % 100 >= 90:
        return len(tokens), "plain", None, None, text
    a, b = sorted((h1 % (len(tokens) + 1), h2 % (len(tokens) + 1)))
    prefix, middle, suffix = ("".join(part) for part in (tokens[:a], tokens[a:b], tokens[b:]))
    if h4 % 100 < 20:
        return len(tokens), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(tokens), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_cuts_equal_those_made_by_hand_and_texts_come_back(spark):
    rows = [(i, TEXTS[i % len(TEXTS)], "own") for i in range(60)] + [(None, "no id here", "own"), (3, "x", "own")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, infill string").repartition(3)
    cut = infill.fill_in_middle(docs)
    assert cut.columns == ["doc_id", "text", "infill", "infill_"]
    back = cut.withColumn("back", infill.restored(cut["infill_.output"], cut["infill_.form"])).collect()
    assert len(back) == len(rows) and {r["infill_"]["form"] for r in back} == {"plain", "psm", "spm"}
    for row in back:
        text, key = row["text"] or "", "null" if row["doc_id"] is None else row["doc_id"]
        assert tuple(row["infill_"]) == cut_by_hand(text, key) and row["back"] == text
    assert infill.fill_in_middle(docs.limit(0)).count() == 0


def page(article, menu="Home", extra=""):
    return f"""<!DOCTYPE html><html><head><title>Not this</title><style>p{{}}</style></head><body class="has-sidebar">
        <nav><ul><li><a href="/">{menu}</a></ul></nav><script>var t = "</p><article>";</script>{extra}{article}<footer>&copy; x"""


ODD_PAGES = {
    "<article><h1>A &amp; B</h1><p><b>one\n two<br>three<p>four&nbsp;five</article>": "A & B\n\none two three\n\nfour five",
    "<article>bare <i>text</i><!-- no --> on<div>in a box</div>after</article>": "bare text on\n\nin a box\n\nafter",
    "<main><div class='breadcrumb'>x</div><p>kept</p><div id=comments><p>said</p></div></main>": "kept",
    "<article><p>kept</p><aside>no</aside><form><label>Mail</label><input></form><p>too</p><footer>by</footer></article>": "kept\n\ntoo",
    "<article><table><tr><td>a<td>b<tr><td>c</table><ul><li>d<li>e</ul></article>": "a b\n\nc\n\nd\n\ne",
    "<div class='ad'>buy</div><p>no article &lt;here&gt;, 1 < 2 &am</p><section class='cookie-notice'>ok?</section>": "no article <here>, 1 < 2 &am",
    "<article class='comment-free'></article>": "",
    "<section id='comments'><article>a reader's</article></section><article><p>mine": "mine",
    "<p title='a > b'>text</p>": "text",
}


@pytest.mark.parametrize("html", ODD_PAGES)
def test_only_the_article_stays(html):
    _, blocks = page_text.PageReader().read(page(html))
    assert "\n\n".join(text for text, apart, _ in blocks if not apart) == ODD_PAGES[html]


def test_a_page_cut_within_a_tag_keeps_its_text():
    assert [text for text, _, _ in page_text.PageReader().read("<article><p>text<p>more</p><a hre")[1]] == ["text", "more"]


def test_what_recurs_on_a_host_goes_but_copies_and_paragraphs_stay(spark):
    box, shared = "<div>Read all about us</div>", "<p>Released under a licence.</p>"
    rows = [(i, f"http://a.example/{i}", page(f"<article><p>Story {i} is told here</p>{box}{shared}</article>"), 1) for i in range(20)]
    rows += [(100 + i, f"https://b.example:80/{i}", page("<article><p>Copied everywhere</p><div>with its box</div></article>"), 1)
             for i in range(20)]
    rows += [(200 + i, f"//c.example?{i}", page("", extra=f"<p>Plain page {i} of many</p>{box}"), 1) for i in range(6)]
    rows += [(300, "http://d.example/", page(f"<article>{box}</article>"), 1), (301, None, None, 1), (302, "", "", 1), (302, "", "", 1)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, host int").repartition(4)
    got = {r["page_id"]: r["main_text"]["text"] for r in page_text.extract_text(pages).collect()}
    assert all(got[i] == f"Story {i} is told here\n\nReleased under a licence." for i in range(20))
    assert all(got[100 + i] == "Copied everywhere\n\nwith its box" for i in range(20))
    assert all(got[200 + i] == f"Plain page {i} of many" for i in range(6))
    assert (got[300], got[301], got[302]) == ("Read all about us", "", "")
    found = page_text.extract_text(pages)
    assert found.columns == [*pages.columns, "main_text"] and found.count() == len(rows)
    assert page_text.extract_text(pages.limit(0)).count() == 0


@pytest.mark.parametrize("matrix", [np.diag([3., 3, 3, 1, 0, 0]), np.ones((20, 20)), np.eye(30), np.diag([5., 5 - 1e-9, 1, 1e-3]),
                                    np.cov(np.random.default_rng(2).standard_normal((60, 50)) * np.arange(1, 51), rowvar=False)])
def test_contour_eigenvectors_equal_a_dense_solver(matrix):
    values, vectors = whitening.leading_eigenvectors(matrix, 16)
    want = np.linalg.eigvalsh(matrix)[::-1]
    want = want[want > 1e-12 * want[0]][:16]
    assert np.allclose(values, want, rtol=1e-12, atol=1e-13 * want[0])
    assert np.allclose(matrix @ vectors, vectors * values, atol=1e-12 * want[0])
    assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-13)


def test_inertia_counts_eigenvalues():
    matrix = np.diag([4., 2, 2, 0, -1])
    assert [whitening.eigenvalues_above(matrix, s) for s in (-2, -0.5, 1, 3, 5)] == [5, 4, 3, 1, 0]
    assert whitening.eigenvalues_above(np.array([[0., 1], [1, 0]]), 0) == 1


def test_whitened_components_equal_a_direct_computation(spark):
    rng = np.random.default_rng(3)
    vectors = (rng.standard_normal((400, 20)) * np.linspace(0.2, 2, 20)).tolist()
    rows = [(i, v, "own") for i, v in enumerate(vectors + vectors[:150])]
    rows += [(900, None, "own"), (901, [None] + vectors[0][1:], "own"), (902, [float("nan")] + vectors[0][1:], "own"),
             (903, [float("-inf")] + vectors[0][1:], "own")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, whitened string").repartition(5)
    fit = whitening.fit_whitening(table)
    steps = np.floor(np.array(vectors, np.float32).astype(float) * 64).astype(int)
    distinct = np.unique(steps, axis=0)
    n, sums = len(distinct), distinct.sum(axis=0)
    centred = distinct - sums / n
    covariance = centred.T @ centred / n
    values, axes = (a[..., ::-1] for a in np.linalg.eigh(covariance))
    assert fit.n == n and np.allclose(fit.explained, values[:16] / values.sum()) and fit.identity_error < 1e-10
    whitened = whitening.whiten(table, fit)
    assert whitened.columns == [*table.columns, "whitened_"]
    for row in whitened.collect():
        if row["vec_id"] >= 900:
            assert row["whitened_"] is None
            continue
        x = steps[row["vec_id"] % 400]
        assert row["whitened_"]["deviation"] == int(((n * x - sums) ** 2).sum())
        want = (x - sums / n) @ axes[:, :16] / np.sqrt(values[:16])
        assert np.allclose(np.abs(row["whitened_"]["components"]), np.abs(want), atol=1e-9)
    assert whitening.fit_whitening(table.limit(0)) is None and whitening.whiten(table.limit(0), fit).count() == 0


def test_huge_and_constant_vectors_have_a_result(spark):
    rows = [(1, [1e30, 1.0]), (2, [-1e30, 1.0]), (3, [0.5, 1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    fit = whitening.fit_whitening(table)
    got = [r["whitened"] for r in whitening.whiten(table, fit).collect()]
    assert len(fit.explained) == 1 and any(r["deviation"] is None for r in got) and all(len(r["components"]) == 1 for r in got)
    same = table.where("vec_id = 3")
    assert whitening.whiten(same, whitening.fit_whitening(same)).first()["whitened"]["components"] == []
