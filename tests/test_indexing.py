"""End-to-end cases over small made-up tables."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from graphsync import jobs
from helpers import IX, REPO, ROOT, message, node, record, resource, write_tables


def _search_prior(uri, seq=-1):
    return [(uri, "id", 0, uri, seq), (uri, "title", 0, "stale", seq)]


def test_gate_before_compaction(spark, table_dir):
    # x: removed, then upserted while not indexable -> gone (keeping the last raw
    # event would wrongly keep it). y: upserted while not indexable -> stays.
    x, y = ROOT + "/x", ROOT + "/y"
    write_tables(
        spark, table_dir,
        resources=[resource(x, node("/x", indexable=False)), resource(y, node("/y", indexable=False))],
        change_messages=[message(1, "/x", "NODE_REMOVED"), message(2, "/x"), message(3, "/y")],
        search_index=_search_prior(x) + _search_prior(y))
    docs = {r["doc_id"] for r in jobs.maintain_search_index(spark, table_dir).collect()}
    assert docs == {y}


def test_indexable_without_key_reaches_only_rdf_sinks(spark, table_dir):
    x = ROOT + "/x"
    write_tables(spark, table_dir,
                 resources=[resource(x, node("/x", key=None, title="t"))],
                 change_messages=[message(1, "/x", "NODE_REMOVED"), message(2, "/x")])
    actions = {(r["indexer"], r["op"]) for r in jobs.route_to_sinks(spark, table_dir).collect()
               if r["seq"] == 2}
    assert actions == {("triples", "upsert"), ("notify", "upsert")}
    assert jobs.search_index_from_empty(spark, table_dir).count() == 0
    assert {r["s"] for r in jobs.maintain_triple_index(spark, table_dir).collect()} == {x}
    letters = {(r["seq"], r["indexer"], r["reason"]) for r in jobs.dead_letters(spark, table_dir).collect()}
    assert (2, "search", "no_transform_key") in letters


def test_binary_cascades_to_its_parent(spark, table_dir):
    parent, ds, sysds = ROOT + "/a", ROOT + "/a/ds1", ROOT + "/svc:system/ds9"
    binary = lambda path, par: node(path, f"a <{REPO}NonRdfSourceDescription>", indexable=False,
                                    key=None, parent=par)
    write_tables(
        spark, table_dir,
        resources=[resource(parent, node("/a", title="A")), resource(ds, binary("/a/ds1", "/a")),
                   resource(sysds, binary("/svc:system/ds9", "/a"))],
        transform_results=[record(parent, "default", '[{"title": ["A"]}]')],
        change_messages=[message(1, "/a/ds1"), message(2, "/svc:system/ds9"),
                         message(3, "/a/ds1", "NODE_REMOVED")])
    cascades = [(r["seq"], r["hop"], r["uri"], r["child"])
                for r in jobs.cascade_to_parents(spark, table_dir).collect()]
    assert cascades == [(1, 1, parent, ds)]
    routed = {(r["seq"], r["hop"], r["uri"], r["cause"])
              for r in jobs.route_to_sinks(spark, table_dir).where("indexer = 'search'").collect()}
    assert routed == {(1, 1, parent, "parent"), (3, 0, ds, "event")}


def test_malformed_and_failed_lookups_are_dead_letters(spark, table_dir):
    write_tables(spark, table_dir,
                 resources=[resource(ROOT + "/gone", "<html>404</html>", status=404)],
                 change_messages=[message(1, "/a b"), message(2, None), message(3, "/gone"),
                                  message(4, "/never")])
    got = {(r["seq"], r["reason"]) for r in jobs.dead_letters(spark, table_dir).collect()}
    assert got == {(1, "invalid_uri"), (2, "missing_header"), (3, "lookup_failed"),
                   (4, "lookup_failed")}


def test_crawl_survives_cycles_and_shared_children(spark, table_dir):
    contains = lambda *kids: [f"ldp:contains <{ROOT}{k}>" for k in kids]
    write_tables(
        spark, table_dir,
        resources=[
            resource(ROOT, node("", *contains("/a", "/b"), indexable=False, key=None)),
            resource(ROOT + "/a", node("/a", *contains("/c", "/b"), indexable=False)),
            resource(ROOT + "/b", node("/b", *contains("/c", "/a"))),
            resource(ROOT + "/c", node("/c", *contains(""))),
            resource(ROOT + "/lonely", node("/lonely")),
        ],
        reindex_requests=[(1, None, ROOT, None, "tester"), (2, None, ROOT + "/c", "true", "tester"),
                          (3, None, "not a uri", "true", "tester"), (4, None, None, None, "tester")])
    depth = {(r["request_id"], r["uri"]): r["depth"] for r in jobs.crawl_depth(spark, table_dir).collect()}
    assert depth == {(1, ROOT): 0, (1, ROOT + "/a"): 1, (1, ROOT + "/b"): 1, (1, ROOT + "/c"): 2,
                     (2, ROOT + "/c"): 0, (2, ROOT): 1, (2, ROOT + "/a"): 2, (2, ROOT + "/b"): 2}
    status = {r["request_id"]: (r["status"], r["recursive"])
              for r in jobs.validate_reindex_requests(spark, table_dir).collect()}
    assert status == {1: (200, True), 2: (200, True), 3: (400, True), 4: (400, True)}
    missed = [r["uri"] for r in jobs.unreachable_resources(spark, table_dir).collect()]
    assert missed == [ROOT + "/lonely"]


def _replay(prior, graphs, actions, subtree=False, deleted=None):
    """The index after all actions, one by one; ``deleted`` collects the subjects each delete request names."""
    index = set(prior)
    for seq, hop, uri, op in sorted(actions, key=lambda a: (a[0], -a[1])):
        if op == "upsert":
            scope = {uri}
        elif subtree:
            scope = {uri} | {t[0] for t in index if t[0].startswith((uri + "/", uri + "#"))}
        else:
            scope = {uri} | {t[2] for t in index if t[0] == uri and t[3] == "iri"
                             and (t[2].startswith(uri + "/") or t[2].startswith(uri + "#"))}
        if deleted is not None and any(t[0] == uri for t in index):
            deleted[seq, hop] = sorted(scope)
        index = {t for t in index if t[0] not in scope} | set(graphs.get(uri, []) if op == "upsert" else [])
    return index
