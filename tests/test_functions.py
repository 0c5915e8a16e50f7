"""Column functions: URIs, archive paths, journal names, Turtle, JSON records."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from graphsync.functions.archive import archive_path, journal_name
from graphsync.functions.rdf_text import serialize
from graphsync.functions.turtle import parse_turtle
from graphsync.functions.uris import event_uri, in_scope, is_valid_uri, last_describedby, scope_roots
from graphsync.sources.transforms import decode_record, format_named_fields, decode_responses


def one(spark, col, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(col.alias("r")).first()["r"]


def test_event_uri_trims_every_trailing_slash(spark):
    df = spark.createDataFrame([("http://h:1/rest///", "/a b"), ("http://h/", "x"), (None, "/a"),
                                ("/", "/a")], "b string, i string")
    got = [r["u"] for r in df.select(event_uri(F.col("b"), F.col("i")).alias("u")).collect()]
    assert got == ["http://h:1/rest/a b", "http://hx", None, "/a"]


def test_uri_validity(spark):
    cases = {
        "http://repo.example.net:8080/rest/a/../b?q=1#f": True,
        "http://repo.example.net:8080/rest/a%3Ab": True,
        "http://repo.example.net:8080/rest/ü": True,
        "http://repo.example.net:8080/rest/a b": False,
        "http://repo.example.net:8080/rest/a%zz": False,
        "http://repo.example.net:8080/rest/a|b": False,
        'http://repo.example.net:8080/rest/"q"': False,
        "http://repo.example.net:8080/rest/a\tb": False,
        "not a uri": False,
    }
    df = spark.createDataFrame(list(cases.items()), "u string, want boolean")
    for row in df.select("u", "want", is_valid_uri(F.col("u")).alias("got")).collect():
        assert row["got"] == row["want"], row["u"]


def test_in_scope_is_plain_prefix_text(spark):
    df = spark.createDataFrame([("x/obj-0", "x/obj-0/a"), ("x/obj-0", "x/obj-0#h"),
                                ("x/obj-0", "x/obj-01"), ("x/a_b", "x/a%b/c"), ("x/o", "x/o")],
                               "s string, o string")
    got = [r["r"] for r in df.select(in_scope(F.col("o"), F.col("s")).alias("r")).collect()]
    assert got == [True, True, False, False, True]


def test_scope_roots_lists_every_prefix(spark):
    got = one(spark, scope_roots(F.col("v")), "http://h/a/b#c")
    assert got == ["http:", "http:/", "http://h", "http://h/a", "http://h/a/b", "http://h/a/b#c"]


def test_last_describedby(spark):
    headers = ['<http://x/type>;rel="type"', '<http://x/d1>; rel="describedby"',
               '<http://x/d2> ; rel = describedby ; title="t"']
    assert one(spark, last_describedby(F.col("v")), headers, "v array<string>") == "http://x/d2"
    assert one(spark, last_describedby(F.col("v")), headers[:1], "v array<string>") is None


def test_archive_path_layout_and_encoding(spark):
    rows = [("http://localhost:8080/p1/p2", "localhost/8080/p1/p2.ttl"),
            ("http://h/a//b/c%3Ad+e f", "h/a/b/c%253Ad%2Be+f.ttl"),
            ("http://h/a/../b", None), ("no-scheme/x", None),
            ("http://h/a?q#f", "h/a%3Fq%23f.ttl")]
    df = spark.createDataFrame(rows, "u string, want string")
    for r in df.select("u", "want", archive_path(F.col("u"), ".ttl").alias("got")).collect():
        assert r["got"] == r["want"], r["u"]


def test_journal_name(spark):
    ts = dt.datetime(2026, 3, 4, 5, 6, 7, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([("http://h/a/item", ts), ("plain", ts)], "u string, ts timestamp")
    got = [r["n"] for r in df.select(journal_name(F.col("u"), F.col("ts")).alias("n")).collect()]
    assert got == ["item@20260304050607", "plain@20260304050607"]


BODY = (
    '@prefix dc: <http://purl.org/dc/elements/1.1/> .\n'
    '@prefix ix: <http://vocab.example.net/indexing#> .\n'
    '<> a ix:Indexable , <ix:Indexable> ;\n'
    '   dc:title "  A \\"quoted\\" \\\\ part\\t"@en-GB , "5"^^<http://www.w3.org/2001/XMLSchema#int> ;\n'
    '   dc:extent 12 , 1.5 , true ;\n'
    '   dc:relation <#note>.\n'
    '<#note> dc:title \'single\' .\n'
)


def test_turtle_terms(spark):
    df = spark.createDataFrame([("http://h/r", BODY)], "g string, b string")
    row = parse_turtle(df, "b", "g").first()
    assert row["parse_ok"]
    got = {tuple(t) for t in row["triples"]}
    xsd = "http://www.w3.org/2001/XMLSchema#"
    rdf_type = "http://www.w3.org/1999/02/22-rdf-syntax-ns#type"
    dc = "http://purl.org/dc/elements/1.1/"
    assert got == {
        ("http://h/r", rdf_type, "http://vocab.example.net/indexing#Indexable", "iri", "", ""),
        ("http://h/r", rdf_type, "ix:Indexable", "iri", "", ""),
        ("http://h/r", dc + "title", '  A "quoted" \\ part\t', "literal", "", "en-GB"),
        ("http://h/r", dc + "title", "5", "literal", xsd + "int", ""),
        ("http://h/r", dc + "extent", "12", "literal", xsd + "integer", ""),
        ("http://h/r", dc + "extent", "1.5", "literal", xsd + "decimal", ""),
        ("http://h/r", dc + "extent", "true", "literal", xsd + "boolean", ""),
        ("http://h/r", dc + "relation", "http://h/r#note", "iri", "", ""),
        ("http://h/r#note", dc + "title", "single", "literal", "", ""),
    }


def test_turtle_rejects_broken_bodies(spark):
    bodies = [('<http://h/a> <http://p> "cut off', False), ("<http://h/a> <http://p> <http://o>", False),
              ("<http://h/a> <http://p> undeclared:x .", False), ("", True),
              ("<http://h/a> <http://p> <http://o> . <http://h/a> <http://p> <http://o> .", True)]
    df = spark.createDataFrame([("http://h/a", b) for b, _ in bodies], "g string, b string")
    rows = parse_turtle(df, "b", "g").collect()
    assert [r["parse_ok"] for r in rows] == [ok for _, ok in bodies]
    assert [len(r["triples"]) for r in rows] == [0, 0, 0, 0, 1]


def test_serialized_graphs_read_back_to_the_same_triples(spark):
    df = spark.createDataFrame([("http://h/r", BODY)], "g string, b string")
    parsed = parse_turtle(df, "b", "g").select("g", "triples")
    original = {tuple(t) for t in parsed.first()["triples"]}
    for lang in ("N-TRIPLES", "TURTLE"):
        text = parsed.select("g", serialize(F.col("triples"), lang).alias("text"))
        again = parse_turtle(text, "text", "g").first()
        assert again["parse_ok"], lang
        assert {tuple(t) for t in again["triples"]} == original, lang


def test_ntriples_line_form(spark):
    line = '<http://h/maps/7> <http://h/terms#scale> "1:25000"@en .'
    df = spark.createDataFrame([("http://h/maps/7", line)], "g string, b string")
    parsed = parse_turtle(df, "b", "g")
    text = parsed.select(serialize(F.col("triples"), "N-TRIPLES").alias("t")).first()["t"]
    assert text == line + "\n"


def test_record_decoding_rules():
    assert decode_record('[{"keeper": ["north wing"], "shelf": []}]') == (True, [("keeper", ["north wing"]), ("shelf", [])])
    assert decode_record('[{"a": [1.50, true, "x"]}, {"b": ["y"], "b": [1]}]') == (
        True, [("a", ["1.50", "true", "x"])])
    for bad in ['[{"keeper": "north wing"}]', "[]", '[{"keeper": ["\\ud800"]}]', '[{"a":[null]}]', '[{"a":["x"],"a":["y"]}]',
                '[{"a":["x"]}, {"b": [', '[["a"]]', '[{"a":[{"b":1}]}]', "<html>500</html>"]:
        assert decode_record(bad) == (False, None), bad
    assert decode_record("[{}]") == (True, [])


def test_record_text_form(spark):
    # Made-up transform responses.
    rows = [("s1", "k", 200, '[{"title": ["x"], "author": ["A B", "C D"], "subject": []}]', None),
            ("s2", "k", 200, "[{}]", None), ("s3", "k", 404, "<html/>", None)]
    df = spark.createDataFrame(rows, "subject string, transform_key string, status int, body string, fetched_at timestamp")
    got = {r["subject"]: r["text"] for r in format_named_fields(decode_responses(df)).collect()}
    assert got == {"s1": "{author=[A B, C D], subject=[], title=[x]}", "s2": ""}
