"""Steps that many jobs share do their work once, on rows made up for these tests."""

from __future__ import annotations

from pyspark.sql import functions as F

from graphsync import jobs
from graphsync.functions.rdf_text import turtle
from graphsync.functions.uris import is_valid_uri
from graphsync.operators.archive import _latest_by_path
from graphsync.plans import run as run_module
from graphsync.plans.run import IndexerRun

from helpers import ROOT, message, node, resource, write_tables


def _tables(spark, folder):
    return write_tables(spark, folder, resources=[resource(f"{ROOT}/a", node("/a", title="A"))],
                        change_messages=[message(1, "/a"), message(2, "/b", "NODE_REMOVED"), message(3, "/bad path")])


def test_targets_are_stored_before_they_fan_out(spark, table_dir, monkeypatch):
    stored, store = [], run_module.cut_lineage
    monkeypatch.setattr(run_module, "cut_lineage", lambda df: stored.append(df.columns) or store(df))
    run = IndexerRun(spark, _tables(spark, table_dir))
    reasons = {(r["seq"], r["indexer"], r["reason"]) for r in run.dead_letters.collect()}
    assert reasons == {(1, "search", "transform_failed"), (3, None, "invalid_uri")}
    assert stored and not any("indexer" in columns for columns in stored)


def _plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_update_requests_join_rendered_graphs(spark, table_dir):
    requests = jobs._triple_run(IndexerRun(spark, _tables(spark, table_dir))).requests()
    assert "INSERT DATA" not in _plan(requests)
    assert [(r["seq"], r["triples"]) for r in requests.where("kind = 'insert'").collect()] == [(1, 4)]


def test_latest_actions_are_stored_before_sinks_filter_them(spark, table_dir):
    latest = IndexerRun(spark, _tables(spark, table_dir)).latest()
    assert "Aggregate" not in _plan(latest.where(F.url_encode("uri") != ""))


def test_turtle_of_a_graph_with_many_subjects(spark):
    fields = ("s", "p", "o", "o_kind", "datatype", "lang")
    number = F.col("id").cast("string")
    columns = (F.concat(F.lit("http://h/"), number), F.lit("http://h/p"), number, F.lit("literal"), F.lit(""), F.lit(""))
    graph = spark.range(20_000).agg(F.collect_list(F.struct(*[c.alias(n) for c, n in zip(columns, fields)])).alias("t"))
    text = graph.select(turtle(F.col("t"))).first()[0]
    assert text.startswith('<http://h/0>\n    <http://h/p> "0" .\n<http://h/1>\n') and text.count(" .\n") == 20_000


def _counted(monkeypatch, module, name) -> list:
    calls, function = [], getattr(module, name)
    monkeypatch.setattr(module, name, lambda *given, **named: calls.append(name) or function(*given, **named))
    return calls


def test_a_batch_removes_copies_of_messages_once(spark, table_dir, monkeypatch):
    calls = _counted(monkeypatch, run_module.ev, "distinct_messages")
    totals = {r["indexer"]: (r["upserts"], r["removals"]) for r in jobs.index_changes_batch(spark, _tables(spark, table_dir)).collect()}
    assert totals == {"search": (0, 1), "triples": (1, 1), "notify": (1, 1)}
    assert len(calls) == 1


def test_change_log_and_crawl_share_parsed_resources(spark, table_dir, monkeypatch):
    calls = _counted(monkeypatch, run_module.rs, "resource_profile")
    folder = write_tables(spark, table_dir, resources=[resource(f"{ROOT}/a", node("/a", title="A"))],
                          change_messages=[message(1, "/a"), message(2, "/a/b", "NODE_REMOVED")])
    upserts = {(r["uri"], r["indexer"]) for r in jobs.crawl_from_change_log(spark, folder).collect()}
    assert upserts == {(f"{ROOT}/a", "triples"), (f"{ROOT}/a", "notify")}
    assert len(calls) == 1


def test_archive_paths_are_built_once(spark):
    latest = spark.createDataFrame([("x", "http://h/a", "upsert", 1, 0), ("x", "http://h/../b", "upsert", 2, 0)],
                                   "indexer string, uri string, op string, seq long, hop int")
    files = _latest_by_path(latest, ".ttl")
    assert [r["path"] for r in files.collect()] == ["h/a.ttl"]
    assert not any("encode" in line for line in _plan(files).splitlines() if "Filter" in line)


def test_plain_uris_are_known_by_one_pattern(spark):
    uris = {"http://h:80/a/b(1)": True, "http://h": True, "http://h/a%2Fb#c": True, "http://h/a\n": False, "http://h/a%2": False,
            "http://h/é?q": True, "http://h:8a/": False, "a b": False}
    judged = spark.createDataFrame([(u,) for u in uris], "uri string").select("uri", is_valid_uri(F.col("uri")).alias("valid"))
    assert {r["uri"]: r["valid"] for r in judged.collect()} == uris
    assert "OR" in _plan(judged)
