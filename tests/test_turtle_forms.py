"""Turtle beyond plain statements: the whole grammar is read, and nothing else."""

from __future__ import annotations

import time

from pyspark.sql import functions as F

from graphsync.functions.turtle import read_graphs
from graphsync.functions.turtle_rest import read_turtle

RDF = "http://www.w3.org/1999/02/22-rdf-syntax-ns#"
XSD = "http://www.w3.org/2001/XMLSchema#"


def test_nested_nodes_collections_and_directives():
    body = """PREFIX ex: <http://x/>
    @base <http://h/b/c> .  # a comment with <../y>
    <../x> ex:p \"\"\"long "q" \\U0001F600\nline\"\"\" ; ex:l ( 1 "a"@en ) ; .
    ex:a\\,b a [ ex:q true ] .
    [ ex:p 2.5 ] ."""
    assert set(read_turtle(body, "http://g/")) == {
        ("http://h/x", "http://x/p", 'long "q" \U0001F600\nline', "literal", "", ""),
        ("http://h/x", "http://x/l", "nested-2", "bnode", "", ""),
        ("_:nested-1", RDF + "first", "a", "literal", "", "en"), ("_:nested-1", RDF + "rest", RDF + "nil", "iri", "", ""),
        ("_:nested-2", RDF + "first", "1", "literal", XSD + "integer", ""),
        ("_:nested-2", RDF + "rest", "nested-1", "bnode", "", ""),
        ("http://x/a,b", RDF + "type", "nested-3", "bnode", "", ""),
        ("_:nested-3", "http://x/q", "true", "literal", XSD + "boolean", ""),
        ("_:nested-4", "http://x/p", "2.5", "literal", XSD + "decimal", "")}


def test_what_is_not_turtle_has_no_graph():
    # Deliberately broken bodies, made up for the test.
    for body in ('<a> <b> "x', '<a> <b> "x"', "(" * 5000, "<a> no:p 1 .", '"s" <p> 1 .', "<html>gone</html>", r'<a> <b> "\ud800" .'):
        assert read_turtle(body, "http://g/") is None, body
    assert read_turtle("", "http://g/") == []


def test_both_readers_serve_one_column(spark):
    bodies = {"http://g/1": "<> <http://p> 1 .", "http://g/2/x": "<../y> <http://p> [ ] .", "http://g/3": "<> <http://p>",
              "http://g/4": None}
    df = spark.createDataFrame(list(bodies.items()), "uri string, body string")
    got = {r["uri"]: (r["parse_ok"], r["triples"] and r["triples"][0]["s"]) for r in read_graphs(df, "body", "uri").collect()}
    assert got == {"http://g/1": (True, "http://g/1"), "http://g/2/x": (True, "http://g/y"),
                   "http://g/3": (False, []), "http://g/4": (None, None)}


def test_namespaces_keep_their_empty_fragment():
    body = "@prefix v: <http://v/#> . @prefix w: <#> . <http://h/a/../b> v:p [ w:q <x#> ] ."
    assert set(read_turtle(body, "http://g/y")) == {
        ("http://h/a/../b", "http://v/#p", "nested-1", "bnode", "", ""), ("_:nested-1", "http://g/y#q", "http://g/x#", "iri", "", "")}


def test_the_graph_of_a_large_container_is_read_in_linear_time(spark):
    # A container with made-up children, each listed twice.
    children = ", ".join(f"<http://g/c/{i // 2}>" for i in range(200_000))
    df = spark.createDataFrame([("http://g/c", f"<> <http://p> {children} .")], "uri string, body string")
    start = time.monotonic()
    assert read_graphs(df, "body", "uri").select(F.size("triples")).first()[0] == 100_000
    assert time.monotonic() - start < 30
