"""Change logs stored as folders, sink stores that last, and inputs at the edges."""

from __future__ import annotations

import os
import shutil

import pytest

from graphsync import jobs
from graphsync.functions.rdf_text import serialize
from graphsync.functions.turtle import parse_turtle
from graphsync.operators.archive import _file_system, export_tree, read_tree
from graphsync.operators.facts import cascade_chains
from graphsync.plans.store import SinkStore
from graphsync.sources.tables import SCHEMAS, read_table, table_path
from pyspark.sql import functions as F

from helpers import INDEXERS, ROOT, message, node, record, resource, write_tables

TRIPLE = "struct<s:string,p:string,o:string,o_kind:string,datatype:string,lang:string>"


def rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.fixture()
def folder_log(spark, data_dir, table_dir):
    """The smallest tables, with the change log as a folder of several part files."""
    source = os.path.join(data_dir, "sf0.001")
    for name in SCHEMAS:
        if name != "change_messages":
            copy = shutil.copytree if os.path.isdir(table_path(source, name)) else shutil.copy
            copy(table_path(source, name), table_path(table_dir, name))
    read_table(spark, source, "change_messages").repartition(3).write.parquet(table_path(table_dir, "change_messages"))
    return table_dir


def test_streams_read_a_log_stored_as_a_folder(spark, folder_log):
    expected = rows(jobs.maintain_search_index(spark, folder_log))
    assert expected and rows(jobs.stream_search_index(spark, folder_log)) == expected


def test_store_with_a_file_uri_keeps_its_state_over_runs(spark, folder_log, table_dir):
    root = f"file://{table_dir}/store"
    first = rows(jobs.index_changes_batch(spark, folder_log, root))
    store = SinkStore(spark, root)
    before = rows(store.read("search", "doc_id string"))
    assert before and rows(jobs.index_changes_batch(spark, folder_log, root)) == first
    assert store.committed() == [0, 1] and rows(store.read("search", "doc_id string")) == before


@pytest.mark.parametrize("as_file", [True, False])
def test_streams_read_single_files_and_folders(spark, table_dir, as_file):
    write_tables(spark, table_dir, change_messages=[message(1, "/a")], resources=[resource(f"{ROOT}/a", node("/a"))],
                 transform_results=[record(f"{ROOT}/a", "default", '[{"title": ["x"]}]')])
    log = table_path(table_dir, "change_messages")
    if as_file:
        part = next(f for f in os.listdir(log) if f.endswith(".parquet"))
        os.replace(log, log + "-folder")
        shutil.copy(f"{log}-folder/{part}", log)
    assert rows(jobs.stream_search_index(spark, table_dir)) == rows(jobs.maintain_search_index(spark, table_dir)) != []


def test_refused_paths_and_unwritable_graphs_are_reported(spark, table_dir):
    files = spark.createDataFrame([("a/b", "x"), ("n" * 300, "y")], "path string, content string")
    assert [r["path"] for r in export_tree(files, f"{table_dir}/tree").collect()] == ["n" * 300]
    assert rows(read_tree(files.limit(1), f"{table_dir}/tree")) == [("a/b", "x")]
    assert _file_system("dbfs:/x/y")[1] == "/dbfs/x/y"
    graph = spark.createDataFrame([([("http://h/a", f"http://h/terms/{n}", "x", "literal", "", "")],) for n in ("12", "t12")],
                                  f"triples array<{TRIPLE}>")
    assert [r[0] is None for r in graph.select(serialize(F.col("triples"), "RDF/XML")).collect()] == [True, False]


def test_jobs_write_their_tables(spark, table_dir):
    write_tables(spark, table_dir, change_messages=[message(5, "/a"), message(6, "/a b")], resources=[resource(f"{ROOT}/a", node("/a"))],
                 transform_results=[record(f"{ROOT}/a", "default", '[{"title": ["x"]}]')], reindex_requests=[(1, None, None, None, "tester")],
                 indexers=[*INDEXERS, ("journal", "NAMEDFIELDS", "journal", None, None, None)])
    for job, table in [("maintain_search_index", "search"), ("maintain_triple_index", "triples"), ("dead_letters", "dead_letters"),
                       ("reject_malformed_events", "dead_letters"), ("journal_named_fields", "journal")]:
        root = f"{table_dir}/{job}"
        result = rows(getattr(jobs, job)(spark, table_dir, store_root=root))
        store = SinkStore(spark, root)
        assert result and len(store.read(table, "x int").collect()) == len(result)
    assert SinkStore(spark, f"{table_dir}/maintain_triple_index").state()["applied"] == {"triples": 6}
    jobs.reindex_from_requests(spark, table_dir, f"{table_dir}/answers")
    assert [r["status"] for r in SinkStore(spark, f"{table_dir}/answers").read("reindex_answers", "").collect()] == [400]


def test_a_resource_is_not_its_own_parent(spark):
    facts = spark.createDataFrame([("http://h/a", True, True, "http://h/a")],
                                  "uri string, found boolean, cascades boolean, parent string")
    assert cascade_chains(facts.select("uri"), facts).count() == 0


@pytest.mark.parametrize("lang", ["TURTLE", "N-TRIPLES", "N3"])
def test_blank_subjects_survive_a_round_trip(spark, lang):
    df = spark.createDataFrame([("http://h/g", "_:b1 <http://h/p> _:b2 .")], "g string, body string")
    parsed = parse_turtle(df, "body", "g").select("g", "triples", serialize(F.col("triples"), lang).alias("text"))
    again = parse_turtle(parsed.select("g", "text"), "text", "g").first()
    assert again["parse_ok"] and again["triples"] == parsed.first()["triples"]


def test_mapping_dead_letters_and_one_sided_links(spark, table_dir):
    program = "@prefix dc : <http://purl.org/dc/elements/1.1/> ;\n/* two\nlines */\n  path / rule ;  \nx = no:y :: xsd:string ;\n"
    write_tables(spark, table_dir, field_mappings=[("default", "http://h/Map", program)], resources=[
        resource(f"{ROOT}/a", node("/a", f"ldp:contains <{ROOT}/b> , <{ROOT}/gone>")),
        resource(f"{ROOT}/b", node("/b", parent="/a", key="other")), resource(f"{ROOT}/c", node("/c", parent="/a", key=None))])
    assert set(map(tuple, jobs.mapping_dead_letters(spark, table_dir).collect())) == {
        ("bad_rule", "default", "http://h/Map", 4, "path / rule ;", None),
        ("bad_rule", "default", "http://h/Map", 5, "x = no:y :: xsd:string ;", None),
        ("no_mapping", "default", None, None, None, f"{ROOT}/a"), ("unknown_transform", "other", None, None, None, f"{ROOT}/b")}
    assert rows(jobs.audit_containment(spark, table_dir)) == [
        (f"{ROOT}/a", f"{ROOT}/c", False, True, True), (f"{ROOT}/a", f"{ROOT}/gone", True, True, False)]
