"""Toxicity, secrets, URL rules and nearest neighbours on small made-up tables."""

from __future__ import annotations

import random

from urllib.parse import urljoin, urlsplit

import numpy as np
import pytest

from crashlens.llm import neighbours, secret_scan, toxicity, url_filter
from tests.llm.conftest import ODD_TEXTS


def test_automaton_finds_stems_and_single_edits():
    found = toxicity.TermAutomaton(["moron", "zorg"], ["moron", "zorg", "worthless"]).weight
    assert found("moronic") == found("zorgling") == 1.0
    assert found("mor0n") == found("morron") == found("moon") == found("wortless") == toxicity.MISSPELLED
    assert found("oron") == found("zor") == found("mroon") == found("") == found("m") == 0.0


def made_up_posts(seed: int, n: int) -> list[tuple[int, str, int]]:
    """Invented posts; toxic ones use words that begin with an invented insult."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("abdefgilmnorst", k=rng.randint(3, 8))) for _ in range(400)]
    rows = []
    for i in range(n):
        text, toxic = rng.choices(words, k=60), int(i % 5 == 0)
        for _ in range(3 * toxic):
            text[rng.randrange(60)] = "quazzik" + rng.choice(["", "en", "or", "ta"])
        rows.append((seed * 10_000 + i, " ".join(text), toxic))
    return rows


def test_masked_first_letters_are_found():
    found = toxicity.AbuseMeter([], toxicity.SEED_TERMS)
    # Made-up comments.
    assert all(found.measure(f"what a {word} you are") == toxicity.MISSPELLED for word in ("1diot", "diot", "@sshole", "*diot"))
    assert all(found.measure(f"the {word} was fine") == 0 for word in ("boron", "closer", "regenerate", "retardant"))


def test_toxicity_learns_terms_and_forgives_quotes(spark, documents):
    labelled = spark.createDataFrame(made_up_posts(1, 400), "id long, text string, toxic int")
    held_out = made_up_posts(2, 200)
    got = toxicity.toxicity_scores(documents([t for _, t, _ in held_out], "abuse"), labelled).collect()
    right = sum(r["predicted"] == held_out[r["doc_id"]][2] for r in got)
    assert len(got) == 200 and right >= 195
    meter = toxicity.AbuseMeter(["idiot"], ["idiot"])
    assert meter.measure("you idiot") > meter.measure('he wrote "you idiot" again') > 0
    odd = toxicity.toxicity_scores(documents(ODD_TEXTS), labelled).collect()
    assert len(odd) == len(ODD_TEXTS) and not any(r["predicted"] for r in odd)


def test_toxicity_without_labels_uses_the_seed_terms(spark, documents):
    none = spark.createDataFrame([], "id long, text string, toxic int")
    got = toxicity.toxicity_scores(documents(["a fine day", "you worthless idiot, you moron"]), none).collect()
    assert {r["doc_id"]: r["predicted"] for r in got} == {0: 0, 1: 1}


def made_up_snippets() -> list[tuple[str, int]]:
    """Invented values: secrets follow a key's name, checksums and paths do not."""
    rng = random.Random(4)

    def value() -> str:
        return "".join(rng.choices("0123456789abcdef", k=40))

    secrets = [(f'set the token = "{value()}" now', 1) for _ in range(60)]
    return secrets + [(f"see commit {value()} for it", 0) for _ in range(40)] + [
        (f"open /static/images/page{i:04d}/index_default here", 0) for i in range(40)
    ]


def test_forest_removes_false_findings(spark, documents):
    reviewed = made_up_snippets()
    labelled = spark.createDataFrame(reviewed[::2], "text string, secret int")
    held_out = reviewed[1::2]
    got = secret_scan.find_secrets(documents([t for t, _ in held_out], "finding"), labelled).collect()
    assert len(got) == len(held_out)
    assert sum(r["secret"] == bool(held_out[r["doc_id"]][1]) for r in got) >= 0.95 * len(got)
    assert secret_scan.find_secrets(documents(ODD_TEXTS[:8])).count() == 0
    alone = secret_scan.find_secrets(documents(["password=4f8a1b2c3d4e5f6a7b", "plain words", "4f8a1b2c3d4e5f6a7b"])).collect()
    assert [(r["doc_id"], r["position"], r["secret"]) for r in sorted(alone)] == [(0, 0, True), (2, 0, False)]


def test_named_values_of_any_length_and_signs_are_found(spark, documents):
    # All passwords here are made up for the test.
    texts = ["login password=hunter2 now", 'pwd = "Tr0ub4dor&3xyz!" here', "the password: correct-horse-staple", "bearer Xy&z1"]
    got = {r["doc_id"]: (r["position"], r["finding"], r["secret"]) for r in secret_scan.find_secrets(documents(texts)).collect()}
    assert got[0] == (1, "hunter2", True) and got[1] == (2, "Tr0ub4dor&3xyz!", True)
    assert got[2] == (2, "correct-horse-staple", True) and got[3][:2] == (1, "Xy&z1")


def test_every_value_of_a_word_is_found(spark, documents):
    # The keys are made up for the test.
    keys = ["4f8a1b2c3d4e5f6a7b", "9z8y7x6w5v4u3t2s1r", "a1b2c3d4e5f6g7h8i9j0k"]
    word = f'{{"token":"{keys[0]}","id":"{keys[1]}","password":"{keys[2]}"}}'
    got = secret_scan.findings(documents([word])).collect()
    assert sorted((r["offset"], r["finding"]) for r in got) == [(word.index(k), k) for k in keys]
    got = secret_scan.findings(documents([f'token = "{keys[0]}"### "{keys[1]}","{keys[2]}"'])).collect()
    assert sorted(r["finding"] for r in got) == sorted(keys)


def test_url_rules_and_aliases(spark):
    urls = {
        1: "http://Shop.Example.com/en/a?x#y", 2: "https://www.example.com/en/a", 3: "ftp://example.com/en",
        4: "http://a.net/es/1", 5: "http://mirror.org/copy", 6: "http://other.org/", 7: None, 8: "no scheme/en/",
        9: "http://hop.org/1", 10: "http://hop.org/1", 11: "http://allowed.com/x", 12: "http://host.only",
    }
    pages = spark.createDataFrame([(i, u, None, "clash") for i, u in urls.items()], "page_id long, url string, html string, host string")
    rules = spark.createDataFrame(
        [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"), ("net", "/es/", "block")],
        "host string, path string, verdict string",
    )
    links = spark.createDataFrame(
        [("hop.org/1", "mirror.org/copy"), ("mirror.org/copy", "a.net/es/1"), ("allowed.com/x", "a.net/es/1"), (None, "x")],
        "source string, target string",
    )
    rows = {r["page_id"]: tuple(r)[1:] for r in url_filter.judge_urls(pages, rules, links).collect()}
    assert len(rows) == len(urls)
    assert rows[1] == ("shop.example.com", "/en/a", "example.com/en/", "block")
    assert rows[2] == ("www.example.com", "/en/a", "www.example.com/en/", "allow")
    assert rows[3] == ("example.com", "/en", "com/", "allow")
    assert rows[4][2:] == ("net/es/", "block")
    assert rows[5][2:] == rows[9][2:] == rows[10][2:] == (None, "block")
    assert rows[6][2:] == (None, "allow") and rows[7] == rows[8] == ("", "", None, "allow")
    assert rows[11][2:] == ("com/", "allow") and rows[12] == ("host.only", "", None, "allow")


def test_a_link_to_a_blocked_address_outside_the_pages_blocks(spark):
    html = '<meta http-equiv="refresh" content="0; url=http://a.net/es/1">'
    pages = spark.createDataFrame(
        [(1, "http://hop.org/1", html), (2, "http://hop.org/2", None)], "page_id long, url string, html string"
    )
    rules = spark.createDataFrame([("net", "/es/", "block")], "host string, path string, verdict string")
    got = url_filter.judge_urls(pages, rules, url_filter.page_links(pages)).collect()
    assert {r["page_id"]: r["verdict"] for r in got} == {1: "block", 2: "allow"}


def test_page_links_search_each_page_once(spark):
    pages = spark.createDataFrame([(1, "http://a.com/", "")], "page_id long, url string, html string")
    plan = url_filter.page_links(pages)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("http-equiv") == 1


def test_page_links_read_canonical_links_and_redirects(spark):
    html = '<link href="/b" rel="canonical"><meta http-equiv="refresh" content="0; url=http://C.org/d?q">'
    pages = spark.createDataFrame([("http://www.a.org/x/", html), (None, None)], "url string, html string")
    found = {tuple(r) for r in url_filter.page_links(pages).collect()}
    assert found == {("www.a.org/x/", "www.a.org/b"), ("www.a.org/x/", "c.org/d?q"), ("www.a.org/x/", "a.org/x")}


def test_queries_tell_pages_apart(spark):
    html = '<meta content="0; url=http://a.net/es/1" http-equiv="refresh">'
    pages = spark.createDataFrame(
        [(1, "http://b.org/w?p=1", html), (2, "http://b.org/w?p=2", None), (3, "http://b.org/w?p=1#top", None)],
        "page_id long, url string, html string",
    )
    rules = spark.createDataFrame([("net", "/es/", "block")], "host string, path string, verdict string")
    got = url_filter.judge_urls(pages, rules, url_filter.page_links(pages)).collect()
    assert {r["page_id"]: r["verdict"] for r in got} == {1: "block", 2: "allow", 3: "block"}


def test_links_resolve_as_a_browser_does(spark):
    page = "http://a.org/x/y/z?q=1"
    links = ["b", "./b", "../b?c", "../../../b", "/b/../c", "?n=2", "//c.org/d", "https://C.org/e", "..", ".", "b/"]
    table = spark.createDataFrame([(x, page) for x in links], "link string, page string")
    got = {r[0]: r[1] for r in table.select("link", url_filter.url_address(url_filter.resolved_url(table["link"], table["page"]))).collect()}
    for link in links:
        parts = urlsplit(urljoin(page, link))
        assert got[link] == parts.netloc.lower() + parts.path + (f"?{parts.query}" if parts.query else ""), link


def test_neighbours_match_brute_force(spark):
    rng = np.random.default_rng(7)
    centres = rng.normal(size=(12, 16))
    vectors = [(centres[i % 12] + 0.3 * rng.normal(size=16)).tolist() for i in range(900)] + [[1.0] * 16] * 300
    odd = [None, [], [0.0] * 16, [1.0] * 15 + [None], [float("nan")] * 16, [float("inf")] * 16, [1.0, 2.0]]
    rows = [(i, v, "clash") for i, v in enumerate(vectors + odd)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, bucket string")
    found = neighbours.nearest(table, table.where("vec_id % 20 = 0 or vec_id >= 1200"), k=10).toPandas()
    data, hits = np.array(vectors), 0
    for query, own in found.groupby("query_id"):
        score = np.sqrt(((data - data[query]) ** 2).sum(axis=1))
        score[query] = np.inf
        want = np.lexsort((np.arange(len(data)), score))[:10]
        own = own.sort_values("rank")
        assert own["rank"].tolist() == list(range(1, 11))
        assert np.allclose(own["score"], score[own["vec_id"]])
        hits += len(set(want) & set(own["vec_id"]))
    assert found["query_id"].nunique() == 60 and hits >= 0.9 * 600


@pytest.mark.parametrize("count", [0, 1, 4])
def test_neighbours_of_a_tiny_table_are_all_candidates(spark, count):
    table = spark.createDataFrame([(i, [1.0, float(i)]) for i in range(count)], "vec_id long, embedding array<double>")
    assert neighbours.nearest(table, table, k=10).count() == count * max(count - 1, 0)
