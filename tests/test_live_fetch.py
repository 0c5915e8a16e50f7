"""Fetching from a repository: over an in-process fake one, and over recorded answers."""

from __future__ import annotations

from pyspark.sql import functions as F

from graphsync.functions.uris import resolve_reference
from graphsync.sources.live import fetch_resources
from graphsync.sources.tables import HTTP_RESPONSES

# A made-up repository: HEAD answers with Link headers, GET with Turtle.
PAGES = {
    ("HEAD", "http://h/a"): (200, ['<http://h/a/meta>; rel="describedby"'], None, None),
    ("GET", "http://h/a/meta"): (200, [], "text/turtle", "<http://h/a> <http://p> \"x\" ."),
    ("HEAD", "http://h/b"): (200, [], None, None),
    ("GET", "http://h/b"): (200, [], "text/turtle", "<http://h/b> <http://p> \"y\" ."),
    ("HEAD", "http://h/gone"): (404, [], None, None),
}


def test_fetch_follows_describedby_and_keeps_failures(spark):
    pages = dict(PAGES)

    def fake_transport():
        return lambda method, url: pages.get((method, url), (500, [], None, None))

    uris = spark.createDataFrame([("http://h/a",), ("http://h/b",), ("http://h/gone",), ("http://h/a",)],
                                 "uri string")
    got = {r["uri"]: (r["status"], r["rdf_body"]) for r in fetch_resources(uris, fake_transport).collect()}
    assert got == {"http://h/a": (200, '<http://h/a> <http://p> "x" .'),
                   "http://h/b": (200, '<http://h/b> <http://p> "y" .'),
                   "http://h/gone": (404, None)}


def test_a_failed_connection_is_a_row_without_status(spark):
    def broken_transport():
        def ask(method, url):
            raise ConnectionError(url)
        return ask

    rows = fetch_resources(spark.createDataFrame([("http://h/a",)], "uri string"), broken_transport).collect()
    assert [(r["uri"], r["status"], r["rdf_body"]) for r in rows] == [("http://h/a", None, None)]


def test_references_resolve_as_in_rfc_3986(spark):
    cases = {"g:h": "g:h", "g": "http://a/b/c/g", "./g": "http://a/b/c/g", "g/": "http://a/b/c/g/", "/g": "http://a/g", "//g": "http://g",
             "?y": "http://a/b/c/d;p?y", "g?y": "http://a/b/c/g?y", "#s": "http://a/b/c/d;p?q#s", "": "http://a/b/c/d;p?q", ".": "http://a/b/c/",
             "..": "http://a/b/", "../g": "http://a/b/g", "../..": "http://a/", "../../g": "http://a/g", "../../../g": "http://a/g",
             "/./g": "http://a/g", "/../g": "http://a/g", "g?y/../x": "http://a/b/c/g?y/../x", "./g/.": "http://a/b/c/g/", "g;x=1/../y": "http://a/b/c/y"}
    df = spark.createDataFrame(list(cases.items()), "ref string, expected string")
    got = df.select("ref", resolve_reference(F.col("ref"), F.lit("http://a/b/c/d;p?q"))).collect()
    assert dict(map(tuple, got)) == cases


def answers(spark, *rows):
    """Recorded answers, made up for the tests: url, method, status, headers, body."""
    return spark.createDataFrame([(u, m, s, [("x-other", "1"), *h], b) for u, m, s, h, b in rows], HTTP_RESPONSES)


def links(*uris):
    return " ".join(f"<> <http://www.w3.org/ns/ldp#contains> <{u}> ." for u in uris)


WEB = [
    ("http://h/r", "HEAD", 301, [("location", "/s/../t")], None), ("http://h/t", "HEAD", 302, [("LOCATION", "u"), ("Location", "x")], None),
    ("http://h/u", "HEAD", 405, [("link", "<http://h/d0>; rel=describedby"), ("Link", '<http://h/d>; rel="describedby"')], None),
    ("http://h/d", "GET", 303, [("Location", "http://h/e")], None), ("http://h/e", "GET", 200, [], links("http://h/loop", "http://h/down", "http://h/none", "http://h/bad", "http://h/r")),
    ("http://h/loop", "HEAD", 307, [("Location", "/loop2")], None), ("http://h/loop2", "HEAD", 307, [("Location", "/loop")], None),
    ("http://h/down", "HEAD", 200, [], None), ("http://h/down", "GET", None, [], None), ("http://h/bad", "HEAD", 200, [], None),
    ("http://h/bad", "GET", 200, [], "<html>"), ("http://h/lost", "HEAD", 301, [], None), ("http://h/apart", "HEAD", 200, [], None),
    ("http://h/apart", "GET", 200, [], links("http://h/r")), ("http://h/p404", "HEAD", 404, [], None), ("http://h/p404", "GET", 404, [], "gone"),
]
