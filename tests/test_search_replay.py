"""The search index from per-resource maxima equals an event-by-event replay."""

from __future__ import annotations

import os

from graphsync import jobs
from graphsync.plans.run import IndexerRun


def test_search_index_equals_event_replay(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    run = IndexerRun(spark, folder)
    facts = {r["uri"]: r for r in run.facts.collect()}
    documents = {}
    for r in run.documents.collect():
        documents.setdefault(r["doc_id"], []).append((r["field"], r["pos"], r["value"]))
    index = {}
    for r in run.tables.search_index.collect():
        index.setdefault(r["doc_id"], []).append((r["field"], r["pos"], r["value"], r["indexed_seq"]))

    def acts(uri):
        f = facts.get(uri)
        return f is not None and f["found"] and f["indexable"] and f["fields_reason"] is None

    for e in sorted(run.events.collect(), key=lambda e: e["seq"]):
        if e["op"] == "remove":
            index.pop(e["uri"], None)
            continue
        f = facts.get(e["uri"])
        if f is None or not f["found"]:
            continue
        chain, node = [], f
        while node is not None and node["found"] and node["cascades"] and node["parent"] \
                and node["parent"] not in chain and node["parent"] != e["uri"]:
            chain.append(node["parent"])
            node = facts.get(node["parent"])
        # Parents are applied before the resource itself (order key seq, -hop).
        for target in list(reversed(chain)) + [e["uri"]]:
            if acts(target):
                index[target] = [row + (e["seq"],) for row in documents[target]]
    expected = sorted((d,) + row for d, rows in index.items() for row in rows)
    got = sorted(tuple(r) for r in jobs.maintain_search_index(spark, folder).collect())
    assert got == expected
