"""Render parsed graphs as RDF text, with built-in string and array functions.

N-Triples is one line per triple. Turtle and N3 group the predicate-object
pairs of each subject under it ('<s> <p> o ;' ... '.'), which the Turtle reader
reads back to the same triples. RDF/XML writes one rdf:Description per triple,
the predicate split into a namespace and an XML local name. Triple order inside
a document follows subject, predicate and object order.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

RDF_NS = "http://www.w3.org/1999/02/22-rdf-syntax-ns#"
LANGUAGES = ("TURTLE", "N-TRIPLES", "N3", "RDF/XML", "RDF/XML-ABBREV")


def validate_language(lang: str) -> str:
    """Reject an unsupported serialisation name before any row is written."""
    if lang not in LANGUAGES:
        raise ValueError(f"unsupported RDF language {lang!r}; expected one of {LANGUAGES}")
    return lang


def _escape_literal(text: Column) -> Column:
    out = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    out = F.replace(out, F.lit('"'), F.lit('\\"'))
    out = F.replace(out, F.lit("\n"), F.lit("\\n"))
    return F.replace(out, F.lit("\r"), F.lit("\\r"))


def _subject_term(t: Column) -> Column:
    return F.when(t["s"].startswith("_:"), t["s"]).otherwise(F.concat(F.lit("<"), t["s"], F.lit(">")))


def _object_term(t: Column) -> Column:
    literal = F.concat(F.lit('"'), _escape_literal(t["o"]), F.lit('"'),
                       F.when(t["lang"] != "", F.concat(F.lit("@"), t["lang"]))
                       .when(t["datatype"] != "", F.concat(F.lit("^^<"), t["datatype"], F.lit(">")))
                       .otherwise(F.lit("")))
    return (F.when(t["o_kind"] == "literal", literal)
            .when(t["o_kind"] == "bnode", F.concat(F.lit("_:"), t["o"]))
            .otherwise(F.concat(F.lit("<"), t["o"], F.lit(">"))))


def _sorted(triples: Column) -> Column:
    return F.array_sort(triples)


def ntriples(triples: Column) -> Column:
    """N-Triples text of a triple array: '<s> <p> o .' lines, each ending in a newline."""
    lines = F.transform(_sorted(triples), lambda t: F.concat(
        _subject_term(t), F.lit(" <"), t["p"], F.lit("> "), _object_term(t), F.lit(" .\n")))
    return F.array_join(lines, "")


def turtle(triples: Column) -> Column:
    """Turtle text: each subject once, its predicate-object pairs joined by ' ;'."""
    def lines(ordered: Column) -> Column:
        def line(t: Column, i: Column) -> Column:
            opened = F.concat(_subject_term(t), F.lit("\n    "))
            before = (F.when(i == 0, opened).when(F.get(ordered, i - 1)["s"] == t["s"], F.lit(" ;\n    "))
                      .otherwise(F.concat(F.lit(" .\n"), opened)))
            return F.concat(before, F.lit("<"), t["p"], F.lit("> "), _object_term(t))
        return F.concat(F.array_join(F.transform(ordered, line), ""), F.when(F.size(ordered) > 0, " .\n").otherwise(""))

    # The sorted triples are bound to a name by the outer call, so that they are sorted once.
    return F.get(F.transform(F.array(_sorted(triples)), lines), F.lit(0))


def _xml_escape(text: Column) -> Column:
    out = F.replace(text, F.lit("&"), F.lit("&amp;"))
    out = F.replace(out, F.lit("<"), F.lit("&lt;"))
    out = F.replace(out, F.lit(">"), F.lit("&gt;"))
    out = F.replace(out, F.lit('"'), F.lit("&quot;"))
    out = F.replace(out, F.lit("\r"), F.lit("&#13;"))
    return out


def rdf_xml(triples: Column) -> Column:
    """RDF/XML text: one rdf:Description per triple.

    NULL if a predicate doesn't end in an XML name, as this format can't write it.
    """
    local_re = r"([A-Za-z_][A-Za-z0-9_.\-]*)$"
    nameless = F.exists(triples, lambda t: ~t["p"].rlike(local_re))

    def element(t):
        local = F.regexp_extract(t["p"], local_re, 1)
        ns = F.substring(t["p"], F.lit(1), F.length(t["p"]) - F.length(local))
        subject = F.when(t["s"].startswith("_:"), F.concat(
            F.lit('rdf:nodeID="'), _xml_escape(F.substring(t["s"], 3, 1 << 30)), F.lit('"'))
        ).otherwise(F.concat(F.lit('rdf:about="'), _xml_escape(t["s"]), F.lit('"')))
        attrs = (F.when(t["o_kind"] == "iri", F.concat(F.lit(' rdf:resource="'), _xml_escape(t["o"]),
                                                         F.lit('"/>')))
                 .when(t["o_kind"] == "bnode", F.concat(F.lit(' rdf:nodeID="'), _xml_escape(t["o"]),
                                                          F.lit('"/>')))
                 .otherwise(F.concat(
                     F.when(t["lang"] != "", F.concat(F.lit(' xml:lang="'), t["lang"], F.lit('"')))
                     .when(t["datatype"] != "", F.concat(F.lit(' rdf:datatype="'),
                                                          _xml_escape(t["datatype"]), F.lit('"')))
                     .otherwise(F.lit("")),
                     F.lit(">"), _xml_escape(t["o"]), F.lit("</p:"), local, F.lit(">"))))
        return F.concat(F.lit("  <rdf:Description "), subject, F.lit('>\n    <p:'), local,
                        F.lit(' xmlns:p="'), _xml_escape(ns), F.lit('"'), attrs,
                        F.lit("\n  </rdf:Description>\n"))

    body = F.array_join(F.transform(_sorted(triples), element), "")
    return F.when(~nameless, F.concat(F.lit('<?xml version="1.0" encoding="UTF-8"?>\n<rdf:RDF xmlns:rdf="' + RDF_NS
                                            + '">\n'), body, F.lit("</rdf:RDF>\n")))


def serialize(triples: Column, lang: str) -> Column:
    """Text of a triple array in ``lang``; an empty array gives an empty graph."""
    validate_language(lang)
    if lang == "N-TRIPLES":
        return ntriples(triples)
    if lang in ("TURTLE", "N3"):
        return turtle(triples)
    return rdf_xml(triples)
