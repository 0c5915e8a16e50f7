"""Read Turtle (and so N-Triples) bodies into triple arrays.

Most bodies hold plain statements only. One regular expression cuts such a body into
its tokens, and each distinct token is read as a term once, so the time grows with the
body alone, also where a container lists hundreds of thousands of children. Bodies that
hold anything else (collections, '[ ]' property lists, long strings, \\U escapes, @base)
go to the reader of the whole grammar; what that rejects too isn't Turtle.
"""

from __future__ import annotations

import re
import sys

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, StructType

from graphsync.config import RDF_TYPE, XSD
from graphsync.functions.turtle_rest import read_turtle, unescaped
from graphsync.sources.tables import TRIPLES

_IRI = r"""<[^<>"{}|^`\\\x00-\x20]*+>"""
_NAME = r"(?:[^\W\d_](?:[\w\-.]*[\w\-])?)?:(?:[\w\-:%](?:[\w\-.:%]*[\w\-:%])?)?"
# White space and comments, then one token; a character that starts none is its own.
_TOKEN = re.compile(rf"""(?:[ \t\r\n]+|\#[^\r\n]*)*+({_IRI}
  | (?:"[^"\\\r\n]*+(?:\\.[^"\\\r\n]*+)*+"|'[^'\\\r\n]*+(?:\\.[^'\\\r\n]*+)*+')
    (?:@[A-Za-z]+(?:-[A-Za-z0-9]+)*|\^\^(?:{_IRI}|{_NAME}))?
  | _:[A-Za-z0-9_](?:[A-Za-z0-9_.\-]*[A-Za-z0-9_\-])?
  | [+-]?(?:[0-9]+\.[0-9]*[eE][+-]?[0-9]+|\.?[0-9]+[eE][+-]?[0-9]+|[0-9]*\.[0-9]+|[0-9]+)
  | {_NAME} | @?[A-Za-z]+ | \Z | .)""", re.VERBOSE | re.DOTALL)
_READ = StructType().add("parse_ok", BooleanType()).add("triples", ArrayType(TRIPLES))
_SCHEME = re.compile(r"[A-Za-z][A-Za-z0-9+.\-]*:")


class _Terms(dict):
    """The term (text, kind, datatype, language) of each token, read when first asked for."""

    def __init__(self, base: str):
        self.base, self.prefixes = base, {}

    def iri(self, token: str) -> str:
        if token[0] != "<":
            prefix, colon, local = token.partition(":")
            if not colon:
                raise ValueError("IRI expected")
            return self.prefixes[prefix] + local
        iri, base = token[1:-1], self.base
        if not iri or _SCHEME.match(iri):
            return iri or base
        if re.search(r"(?:^|/)\.\.?(?:/|$)", iri):
            raise ValueError("dot segments")
        if iri[0] == "#":
            return base.partition("#")[0] + iri
        if iri[0] == "/":
            return re.match(r"(?:[A-Za-z][A-Za-z0-9+.\-]*:)?" + ("" if iri[:2] == "//" else "(?://[^/?#]*)?"), base)[0] + iri
        path = re.split("[?#]", base, maxsplit=1)[0]
        return (path if iri[0] == "?" else path[:path.rfind("/") + 1]) + iri

    def __missing__(self, token: str) -> tuple:
        first = token[0]
        if first in "\"'":
            end = token.rindex(first)
            text, suffix = token[1:end], token[end + 1:]
            term = (unescaped(text) if "\\" in text else text, "literal",
                    self.iri(suffix[2:]) if suffix[:1] == "^" else "", suffix[1:] if suffix[:1] == "@" else "")
        elif token[:2] == "_:":
            term = token[2:], "bnode", "", ""
        elif first in "0123456789+-." and token[-1].isdigit():
            kind = "double" if "e" in token.lower() else "decimal" if "." in token else "integer"
            term = token, "literal", XSD + kind, ""
        elif token in ("true", "false"):
            term = token, "literal", XSD + "boolean", ""
        else:
            term = self.iri(token), "iri", "", ""
        self[token] = term
        return term


def _plain_statements(body: str, base: str) -> dict[tuple, None]:
    """Distinct triples of a body of plain statements; an error if it holds anything else."""
    tokens, terms, triples = _TOKEN.findall(body), _Terms(base), {}
    at, end = 0, tokens.index("")
    while at < end:
        if tokens[at] == "@prefix":
            name, iri, dot = tokens[at + 1:at + 4]
            if name.find(":") != len(name) - 1 or iri[:1] != "<" or dot != ".":
                raise ValueError("prefix expected")
            terms.prefixes[name[:-1]] = terms.iri(iri)
            terms.clear()
            at += 4
            continue
        subject, kind, _, _ = terms[tokens[at]]
        if kind == "literal":
            raise ValueError("literal subject")
        if kind == "bnode":
            subject = "_:" + subject
        mark = ";"
        while mark == ";":
            at += 1
            if tokens[at] in (";", "."):
                if tokens[at - 1] != ";":
                    raise ValueError("predicate expected")
                mark = tokens[at]
                continue
            predicate, kind = (RDF_TYPE, "iri") if tokens[at] == "a" else terms[tokens[at]][:2]
            if kind != "iri":
                raise ValueError("IRI expected")
            mark = ","
            while mark == ",":
                triples[(subject, predicate, *terms[tokens[at + 1]])] = None
                mark = tokens[at + 2]
                at += 2
        if mark != ".":
            raise ValueError(". expected")
        at += 1
    return triples


def _graph(body: str, base: str) -> list[tuple] | None:
    """Distinct (s, p, o, o_kind, datatype, lang) of a body, or None if it isn't Turtle."""
    try:
        return list(_plain_statements(body, base))
    except (ValueError, LookupError):
        return read_turtle(body, base)


# Ship this module's code with the job, so executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@F.arrow_udf(_READ)
def _read_bodies(bodies: pa.Array, bases: pa.Array) -> pa.Array:
    """Whether each body is Turtle, and its triples (none if it isn't); NULL for NULL."""
    offsets, oks, rows = [0], [], []
    for body, base in zip(bodies.to_pylist(), bases.to_pylist()):
        graph = None if body is None else _graph(body, base)
        oks.append(None if body is None else graph is not None)
        rows.extend(graph or ())
        offsets.append(len(rows))
    columns = zip(*rows) if rows else [()] * len(TRIPLES.names)
    values = pa.StructArray.from_arrays([pa.array(c, pa.string()) for c in columns], names=TRIPLES.names)
    absent = pa.array([ok is None for ok in oks], pa.bool_())
    triples = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values, mask=absent)
    return pa.StructArray.from_arrays([pa.array(oks, pa.bool_()), triples], names=_READ.names)


def parse_turtle(df: DataFrame, body_col: str, base_col: str) -> DataFrame:
    """Add ``triples`` (array of distinct s, p, o, o_kind, datatype, lang structs)
    and ``parse_ok`` to ``df``, reading ``body_col`` as Turtle with base ``base_col``.

    Unparsable bodies get ``parse_ok`` false and an empty array; a NULL body
    gives NULL for both.
    """
    # Spark copies a deterministic call to each place that uses its result, and reads bodies again there.
    read = df.withColumn("__read", _read_bodies.asNondeterministic()(F.col(body_col), F.col(base_col)))
    return read.withColumns({name: F.col("__read")[name] for name in _READ.names}).drop("__read")


#: The same under the name that the jobs use.
read_graphs = parse_turtle
