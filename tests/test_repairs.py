"""Repairs of the indexes, and what the jobs leave for external stores."""

from __future__ import annotations

import json
import os

from pyspark.sql import functions as F

from graphsync import jobs
from graphsync.plans.store import SinkStore

from helpers import ROOT, message, node, record, resource, write_tables

SINKS = [("search", "NAMEDFIELDS", "search", None, None, None), ("bulk", "NAMEDFIELDS", "bulk", None, None, "things/record"),
         ("triples", "RDF", "triples", None, None, None), ("journal", "NAMEDFIELDS", "journal", None, None, None),
         ("rdf_archive", "RDF", "rdf_file", "TURTLE", ".ttl", None), ("nt_archive", "RDF", "rdf_file", "N-TRIPLES", ".nt", None)]


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def lines(spark, path):
    return [r["value"] for r in spark.read.text(path).collect()]


def small_repository(spark, folder):
    """A container with a child, one hidden name, and one resource that is gone. All made up."""
    stored = [(f"{ROOT}/a", "title", 0, "old", 1), (f"{ROOT}/gone", "title", 0, "x", 1), (f"{ROOT}/down", "title", 0, "x", 1)]
    return write_tables(
        spark, folder, indexers=SINKS, search_index=stored,
        resources=[resource(f"{ROOT}/a", node("/a", f"ldp:contains <{ROOT}/a/_b>", title="new")),
                   resource(f"{ROOT}/a/_b", node("/a/_b", title="b \\\"q\\\" é")),
                   resource(f"{ROOT}/gone", None, 404), resource(f"{ROOT}/down", None, 500)],
        transform_results=[record(f"{ROOT}/a", "default", '[{"title": ["new"], "none": []}]'),
                           record(f"{ROOT}/a/_b", "default", '[{"title": ["other"]}]')],
        triple_store=[(f"{ROOT}/gone#x", "p", "o", "literal", "", ""), (f"{ROOT}/down/svc:metadata", "p", "o", "literal", "", "")],
        change_messages=[message(1, "/a"), message(2, "/a/_b"), message(3, "/a/gone", "NODE_REMOVED")])


def test_search_repairs_bring_the_index_to_the_current_state(spark, table_dir):
    small_repository(spark, table_dir)
    root = f"{table_dir}/store"
    assert rows(jobs.reconcile_search_index(spark, table_dir, root)) == [
        (f"{ROOT}/a", "replace"), (f"{ROOT}/a/_b", "add"), (f"{ROOT}/gone", "delete")]
    repaired = SinkStore(spark, root).read("search", "doc_id string")
    repaired.write.mode("overwrite").parquet(f"{table_dir}/search_index.parquet")
    assert rows(jobs.reconcile_search_index(spark, table_dir)) == []


def test_triple_repairs_keep_what_is_unknown(spark, table_dir):
    small_repository(spark, table_dir)
    root = f"{table_dir}/store"
    changes = jobs.reconcile_triple_index(spark, table_dir, root)
    assert rows(changes.where("change = 'delete'").select("s")) == [(f"{ROOT}/gone#x",)]
    assert changes.where("change = 'insert'").count() == jobs.parse_triples(spark, table_dir).count()
    SinkStore(spark, root).read("triples", "s string").write.mode("overwrite").parquet(f"{table_dir}/triple_store.parquet")
    assert rows(jobs.reconcile_triple_index(spark, table_dir)) == []


def test_archive_files_give_all_triples_back(spark, table_dir):
    small_repository(spark, table_dir)
    expected = rows(jobs.parse_triples(spark, table_dir).drop("graph"))
    assert rows(jobs.restore_triples_from_archive(spark, table_dir)) == expected
    assert rows(jobs.restore_triples_from_archive(spark, table_dir, "nt_archive")) == expected


def test_field_sources_compare_as_bags(spark, table_dir):
    small_repository(spark, table_dir)
    assert rows(jobs.compare_field_sources(spark, table_dir)) == [(f"{ROOT}/a/_b", "title", ["other"], ['b "q" é'])]


def test_crawl_from_removals_reaches_the_parents_children(spark, table_dir):
    small_repository(spark, table_dir)
    root = f"{table_dir}/store"
    found = jobs.crawl_from_change_log(spark, table_dir, root)
    names = [ix[0] for ix in SINKS]
    assert rows(found) == sorted((f"{ROOT}/{u}", "reindex", ix) for u in ("a", "a/_b") for ix in names)
    store = SinkStore(spark, root)
    assert store.labels() == ["v000000000000", "v000000000000-r000001"]
    assert rows(store.read("search", "").where("field = 'title'").select("doc_id", "value", "indexed_seq")) == [
        (f"{ROOT}/a", "new", 3), (f"{ROOT}/a/_b", "other", 3), (f"{ROOT}/down", "x", 1), (f"{ROOT}/gone", "x", 1)]


def test_exports_are_written_in_order(spark, table_dir):
    small_repository(spark, table_dir)
    jobs.export_search_updates(spark, table_dir, f"{table_dir}/search")
    updates = [json.loads(line) for line in lines(spark, f"{table_dir}/search/1-updates")]
    assert {"delete": {"id": f"{ROOT}/a/gone"}} in updates
    assert {"add": {"doc": {"title": ["new"], "id": [f"{ROOT}/a"]}}} in updates and len(updates) == 3
    assert lines(spark, f"{table_dir}/search/2-commit.json") == ['{"commit": {}}']

    jobs.export_bulk_index(spark, table_dir, f"{table_dir}/bulk")
    assert json.loads(lines(spark, f"{table_dir}/bulk/1-create-index.json")[0])["index"] == "things"
    bulk = [json.loads(line) for line in lines(spark, f"{table_dir}/bulk/2-bulk")]
    at = bulk.index({"index": {"_index": "things", "_type": "record", "_id": f"{ROOT}/a"}})
    assert bulk[at + 1] == {"title": ["new"], "none": []} and len(bulk) == 5

    requests = jobs.export_sparql_updates(spark, table_dir, f"{table_dir}/sparql", form=True)
    bodies = lines(spark, f"{table_dir}/sparql")
    assert len(bodies) == requests.count() == 2 and all(b.startswith("update=INSERT+DATA") for b in bodies)


def test_journal_entries_become_files(spark, table_dir):
    small_repository(spark, table_dir)
    entries = jobs.journal_named_fields(spark, table_dir, f"{table_dir}/journal")
    for entry in entries.collect():
        with open(os.path.join(table_dir, "journal", entry["name"]), encoding="utf-8") as file:
            assert file.read() == entry["content"]


def test_custom_sink_gets_the_graph(spark, table_dir):
    small_repository(spark, table_dir)
    sizes = jobs.parse_triples(spark, table_dir).groupBy("graph").agg(F.count("*")).collect()
    expected = sorted([(f"{ROOT}/a/gone", "remove", 0)] + [(r[0], "upsert", r[1]) for r in sizes])
    assert rows(jobs.custom_sink(spark, table_dir).select("uri", "op", "triples")) == expected
