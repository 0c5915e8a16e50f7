"""Read the Turtle that the plain statements of ``graphsync.functions.turtle`` leave out.

Few bodies need it: those with nested blank nodes, collections, long strings,
``PREFIX`` and ``BASE`` lines, escaped names or relative paths with dots.
"""

from __future__ import annotations

import re
import sys
from itertools import count
from urllib.parse import urljoin

from pyspark import cloudpickle

from graphsync.config import RDF_TYPE, XSD

_RDF = RDF_TYPE.removesuffix("type")
_NAME = r"(?:[\w:\-]|%[0-9A-Fa-f]{2}|\\[_~.\-!$&'()*+,;=/?#@%])"
_TOKEN = re.compile(rf"""(?:\s|\#[^\r\n]*)*+(?:
    (?P<iri><(?:[^<>"{{}}|^`\\\x00-\x20]|\\u[0-9A-Fa-f]{{4}}|\\U[0-9A-Fa-f]{{8}})*+>)
  | (?P<string>\"\"\"(?:(?!\"\"\")(?:[^\\]|\\.))*+\"\"\" | '''(?:(?!''')(?:[^\\]|\\.))*+'''
      | "(?:[^"\\\r\n]|\\.)*+" | '(?:[^'\\\r\n]|\\.)*+')
  | (?P<at>@[A-Za-z]+(?:-[A-Za-z0-9]+)*)
  | (?P<blank>_:\w(?:[\w\-]|\.+(?=[\w\-]))*)
  | (?P<number>[+-]?(?:\d+\.\d*[eE][+-]?\d+|\.?\d+[eE][+-]?\d+|\d*\.\d+|\d+))
  | (?P<name>(?:[^\W\d_](?:[\w\-]|\.+(?=[\w\-]))*)?:(?:{_NAME}(?:{_NAME}|\.+(?={_NAME}))*)?)
  | (?P<word>[A-Za-z]+)
  | (?P<mark>\^\^|[.;,\[\]()])
  | (?P<end>\Z))""", re.VERBOSE | re.DOTALL)
_CONTROL = {"t": "\t", "b": "\b", "n": "\n", "r": "\r", "f": "\f", '"': '"', "'": "'", "\\": "\\"}


def _resolved(base: str, iri: str) -> str:
    """``iri`` read at ``base``. One with a scheme stays as it is, and an empty fragment is kept: namespaces end in one."""
    if re.match(r"[A-Za-z][A-Za-z0-9+.\-]*:", iri):
        return iri
    return urljoin(base, iri) + ("#" if iri.endswith("#") else "")


def unescaped(text: str) -> str:
    def char(m: re.Match) -> str:
        return chr(int(m[1][1:], 16)) if m[1][0] in "uU" and len(m[1]) > 1 else _CONTROL[m[1]]

    out = re.sub(r"\\(u[0-9A-Fa-f]{4}|U[0-9A-Fa-f]{8}|.)", char, text, flags=re.DOTALL)
    out.encode("utf-8")
    return out


class _Graph:
    """One pass over a body. Terms are (text, kind, datatype, language)."""

    def __init__(self, body: str, base: str):
        self.body, self.base, self.at = body, base, 0
        self.prefixes: dict[str, str] = {}
        self.triples: dict[tuple, None] = {}
        self.fresh = count(1)
        self.next()
        while self.kind != "end":
            self.statement()

    def next(self) -> str:
        """Step to the next token and return the text of the one before."""
        before = getattr(self, "text", "")
        found = _TOKEN.match(self.body, self.at)
        if not found:
            raise ValueError("no token")
        self.kind, self.at = found.lastgroup, found.end()
        self.text = found[self.kind]
        return before

    def takes(self, text: str) -> bool:
        if self.kind in ("mark", "word", "at") and self.text == text:
            self.next()
            return True
        return False

    def expect(self, text: str) -> None:
        if not self.takes(text):
            raise ValueError(f"{text} expected")

    def statement(self) -> None:
        directive = self.text.lower() if self.kind == "word" else self.text
        if directive in ("prefix", "@prefix", "base", "@base"):
            self.next()
            if directive.endswith("prefix"):
                if self.kind != "name" or self.text.index(":") != len(self.text) - 1:
                    raise ValueError("prefix expected")
                name = self.next()
                self.prefixes[name] = self.iri()
            else:
                self.base = self.iri()
            if directive[0] == "@":
                self.expect(".")
            return
        alone = self.text == "["
        subject = self.term()
        if subject[1] == "literal":
            raise ValueError("literal subject")
        if not (alone and self.text == "."):
            self.properties(subject)
        self.expect(".")

    def properties(self, subject: tuple) -> None:
        while True:
            predicate = RDF_TYPE if self.takes("a") else self.iri()
            self.add(subject, predicate, self.term())
            while self.takes(","):
                self.add(subject, predicate, self.term())
            if not self.takes(";"):
                return
            while self.takes(";"):
                pass
            if self.text in (".", "]"):
                return

    def add(self, subject: tuple, predicate: str, term: tuple) -> None:
        s = "_:" + subject[0] if subject[1] == "bnode" else subject[0]
        self.triples[(s, predicate, *term)] = None

    def iri(self) -> str:
        if self.kind == "iri":
            return _resolved(self.base, unescaped(self.next()[1:-1]))
        if self.kind != "name":
            raise ValueError("IRI expected")
        prefix, _, local = self.next().partition(":")
        return self.prefixes[prefix + ":"] + re.sub(r"\\(.)", r"\1", local)

    def blank(self) -> tuple:
        return f"nested-{next(self.fresh)}", "bnode", "", ""

    def term(self) -> tuple:
        if self.kind == "string":
            return self.literal()
        if self.kind == "number":
            kind = "double" if "e" in self.text.lower() else "decimal" if "." in self.text else "integer"
            return self.next(), "literal", XSD + kind, ""
        if self.kind == "word" and self.text in ("true", "false"):
            return self.next(), "literal", XSD + "boolean", ""
        if self.kind == "blank":
            return self.next()[2:], "bnode", "", ""
        if self.takes("["):
            node = self.blank()
            if self.text != "]":
                self.properties(node)
            self.expect("]")
            return node
        if self.takes("("):
            items = []
            while not self.takes(")"):
                items.append(self.term())
            rest = (_RDF + "nil", "iri", "", "")
            for item in reversed(items):
                node = self.blank()
                self.add(node, _RDF + "first", item)
                self.add(node, _RDF + "rest", rest)
                rest = node
            return rest
        return self.iri(), "iri", "", ""

    def literal(self) -> tuple:
        quoted = self.next()
        width = 3 if quoted[:3] in ('"""', "'''") else 1
        text = unescaped(quoted[width:-width])
        if self.kind == "at":
            return text, "literal", "", self.next()[1:]
        return text, "literal", self.iri() if self.takes("^^") else "", ""


def read_turtle(body: str, base: str) -> list[tuple] | None:
    """Distinct (s, p, o, o_kind, datatype, lang) of a body, or None if it isn't Turtle."""
    try:
        return list(_Graph(body, base).triples)
    except (ValueError, KeyError, OverflowError, RecursionError):
        return None


# Ship this module's code with the job, so executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
