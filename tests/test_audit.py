"""Reports over the change log and the indexes, on rows made up for these tests."""

from __future__ import annotations

from graphsync import jobs
from graphsync.plans.store import SinkStore

from helpers import REPO, ROOT, message, node, record, resource, write_tables


def test_lifetimes(spark, table_dir):
    log = [message(1, "/a"), message(2, "/a"), message(2, "/a"), message(3, "/a", "NODE_REMOVED"), message(4, "/a", "NODE_REMOVED"),
           message(5, "/a"), message(6, "/b", "NODE_REMOVED"), message(7, "/b", "NODE_REMOVED"), message(8, "/b")]
    log[1] = log[2] = (*log[1][:7], "Zoe")
    write_tables(spark, table_dir, change_messages=log)
    got = {(r["uri"].removeprefix(ROOT), r["lifetime"]): (r["began_seq"], r["ended_seq"], r["upserts"], r["users"])
           for r in jobs.resource_lifetimes(spark, table_dir).collect()}
    assert got == {("/a", 1): (1, 3, 2, ["Zoe", "tester"]), ("/a", 2): (5, None, 1, ["tester"]),
                   ("/b", 1): (None, 6, 0, ["tester"]), ("/b", 2): (8, None, 1, ["tester"])}


def test_purged_subtrees(spark, table_dir):
    def stored(path, seq):
        return f"{ROOT}{path}", "id", 0, f"{ROOT}{path}", seq

    def triple(path):
        return f"{ROOT}{path}", "http://h/p", "x", "literal", "", ""

    write_tables(spark, table_dir, change_messages=[message(10, "/a", "NODE_REMOVED"), message(11, "/a/b", "NODE_REMOVED"), message(12, "/a/c/d")],
                 resources=[resource(f"{ROOT}/a/c/d", node("/a/c/d"))], transform_results=[record(f"{ROOT}/a/c/d", "default", '[{"title": ["x"]}]')],
                 search_index=[stored("/a/b/x", 1), stored("/a/c", 2), stored("/ab", 3), stored("/a/c/d", 4)],
                 triple_store=[triple("/a/b#h"), triple("/ab"), triple("/a/c/d")])
    root = f"{table_dir}/store"
    got = {(r["indexer"], r["entry"].removeprefix(ROOT)): (r["removed_uri"].removeprefix(ROOT), r["removed_seq"])
           for r in jobs.purge_removed_subtrees(spark, table_dir, root).collect()}
    assert got == {("search", "/a/b/x"): ("/a/b", 11), ("search", "/a/c"): ("/a", 10), ("triples", "/a/b#h"): ("/a/b", 11)}
    left = {r["s"].removeprefix(ROOT) for r in SinkStore(spark, root).read("triples", "").collect()}
    assert left == {"/ab", "/a/c/d"}


def test_unmapped_properties(spark, table_dir):
    bodies = [node("/a", 'dc:date "1" , "2"', title="x"), node("/b", 'dc:date "1"', "dc:rights [ dc:title 'y' ]"), node("/c", 'dc:date "3"', indexable=False)]
    write_tables(spark, table_dir, resources=[resource(f"{ROOT}/{k}", body) for k, body in zip("abc", bodies)])
    got = {r["predicate"]: (r["resources"], r["values"], r["distinct_values"]) for r in jobs.unmapped_properties(spark, table_dir).collect()}
    assert got["http://purl.org/dc/elements/1.1/date"] == (2, 3, 2)
    assert not {"http://purl.org/dc/elements/1.1/title", "http://purl.org/dc/elements/1.1/rights", REPO + "x"} & set(got)
