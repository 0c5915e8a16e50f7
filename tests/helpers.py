"""Build small stored-table folders for end-to-end tests.

All rows built here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from graphsync.sources.tables import SCHEMAS, table_path

REPO = "http://vocab.example.net/repository#"
IX = "http://vocab.example.net/indexing#"
ROOT = "http://repo.example.net:8080/rest"
T0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)

PREFIXES = (
    "@prefix repo: <http://vocab.example.net/repository#> .\n"
    "@prefix ix: <http://vocab.example.net/indexing#> .\n"
    "@prefix dc: <http://purl.org/dc/elements/1.1/> .\n"
    "@prefix ldp: <http://www.w3.org/ns/ldp#> .\n"
)

INDEXERS = [
    ("search", "NAMEDFIELDS", "search", None, None, None),
    ("triples", "RDF", "triples", None, None, None),
    ("notify", "NO_CONTENT", "notify", None, None, None),
]


def write_tables(spark, folder, **rows):
    """Write every stored table under ``folder``; tables not given are empty."""
    defaults = {"indexers": INDEXERS, "field_mappings": [
        ("default", "*", "@prefix dc : <http://purl.org/dc/elements/1.1/> ;\ntitle = dc:title :: xsd:string ;\n")]}
    for name, schema in SCHEMAS.items():
        data = rows.get(name, defaults.get(name, []))
        spark.createDataFrame(data, schema).coalesce(1).write.mode("overwrite").parquet(
            table_path(folder, name))
    return folder


def resource(uri, body, status=200, links=None, export=None, minutes=0):
    """A stored fetch row (made up for the tests)."""
    return (uri, T0 + dt.timedelta(minutes=minutes), status, links or [], "text/turtle", body, export)


def message(seq, uri_path, event="PROPERTY_CHANGED", base=ROOT + "/"):
    """A change message row (made up for the tests)."""
    event_type = event if event is None or event.startswith("http") else REPO + event
    return (f"ID:test-{seq}", seq, T0 + dt.timedelta(seconds=seq), base, uri_path, event_type,
            "", "tester")


def record(subject, key, body, status=200):
    return (subject, key, status, body, T0)


def node(path, *extra, indexable=True, key="default", parent=None, title=None):
    """Turtle body of a resource at ROOT + path (made up for the tests)."""
    lines = [PREFIXES, f"<{ROOT}{path}> a repo:Container"]
    if indexable:
        lines[-1] += " , ix:Indexable"
    preds = []
    if key:
        preds.append(f'ix:hasIndexingTransformation "{key}"')
    if parent:
        preds.append(f"repo:hasParent <{ROOT}{parent}>")
    if title:
        preds.append(f'dc:title "{title}"')
    preds.extend(extra)
    body = lines[0] + lines[1] + "".join(f" ;\n    {p}" for p in preds) + " .\n"
    return body
