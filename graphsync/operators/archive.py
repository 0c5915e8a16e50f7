"""File sinks: the RDF and XML archives and the named-field journal.

Each archive is a table first: one row per (indexer, path) with the content of
the last action that maps to the path. Writing it out as a file tree is an
export of that table (``export_tree``), so the table stays the single source of
truth and a replayed batch simply rewrites it.
"""

from __future__ import annotations

import errno
import os
import re
import sys
from collections.abc import Iterator
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphsync.functions.archive import archive_path, has_archive_path, journal_name
from graphsync.functions.rdf_text import serialize
from graphsync.session import cut_lineage
from graphsync.sources.resources import current_resources
from graphsync.sources.transforms import format_record

# Ship this module's code with the job, so executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _latest_by_path(latest: DataFrame, extension: str) -> DataFrame:
    """Keep, per (indexer, path), the action with the greatest order key.

    Refused actions (uri ending in '/', no path) are left out.
    """
    # Asked of the uri, not of the path, or Spark would build each path twice.
    with_path = latest.where(has_archive_path(F.col("uri")) & ~F.col("uri").endswith("/")).withColumn(
        "path", archive_path(F.col("uri"), extension))
    best = with_path.groupBy("indexer", "path").agg(
        F.max_by(F.struct("uri", "op", "seq", "hop"), F.struct(F.col("seq"), -F.col("hop")))
        .alias("a"))
    return best.select("indexer", "path", "a.uri", "a.op", "a.seq")


def rdf_archive(run) -> DataFrame:
    """Final state of every RDF-file indexer: indexer, path, uri, op, seq, content."""
    latest = run.latest()
    graphs = run.profile.select("uri", "triples")
    parts = []
    for ix in run.indexers:
        if ix.target != "rdf_file":
            continue
        lang = ix.rdf_lang or "TURTLE"
        ext = ix.extension or (".nt" if lang == "N-TRIPLES" else ".ttl")
        files = _latest_by_path(latest.where(F.col("indexer") == ix.indexer), ext)
        # A removal leaves an empty graph, which in RDF/XML is not an empty file.
        kept = F.filter("triples", lambda _: F.col("op") == "upsert")
        none = F.array().cast(graphs.schema["triples"].dataType)
        content = serialize(F.coalesce(kept, none), lang)
        parts.append(files.join(graphs, "uri", "left").select(
            "indexer", "path", "uri", "op", "seq", content.alias("content")).where("content is not null"))
    if not parts:
        return run.spark.createDataFrame(
            [], "indexer string, path string, uri string, op string, seq bigint, content string")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def xml_archive(run) -> DataFrame:
    """Final state of the XML archive: path, uri, op, seq, content bytes."""
    latest = run.latest()
    exports = current_resources(run.tables.resources, "xml_export")
    parts = []
    for ix in run.indexers:
        if ix.content_kind != "JCRXML_PERSISTENCE":
            continue
        files = _latest_by_path(latest.where(F.col("indexer") == ix.indexer),
                                ix.extension or ".jcr.xml")
        content = F.when(F.col("op") == "upsert", F.col("xml_export")).otherwise(
            F.lit(b"").cast("binary"))
        parts.append(files.join(exports, "uri", "left").select(
            "path", "uri", "op", "seq", content.alias("content")))
    if not parts:
        return run.spark.createDataFrame(
            [], "path string, uri string, op string, seq bigint, content binary")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def journal_entries(run, indexer: str = "journal") -> DataFrame:
    """Journal entries, never compacted: seq, hop, uri, name, content."""
    acts = run.outcomes.where(F.col("reason").isNull() & (F.col("indexer") == indexer)
                              & ~F.col("uri").endswith("/"))
    records = run.decoded.where("ok").select(F.col("subject").alias("transform_subject"),
                                             "transform_key", "fields")
    text = (run.profile.where(F.col("transform_key").isNotNull())
            .select("uri", "transform_subject", "transform_key")
            .join(records, ["transform_subject", "transform_key"])
            .select("uri", format_record(F.col("fields")).alias("text")))
    return (acts.join(text, "uri", "left")
            .select("seq", "hop", "uri", journal_name(F.col("uri"), F.col("ts")).alias("name"),
                    F.when(F.col("op") == "upsert", F.coalesce(F.col("text"), F.lit("")))
                    .otherwise(F.lit("")).alias("content")))


def _file_system(root: str) -> tuple[FileSystem, str]:
    """File system and folder of ``root``, also where Hadoop names the scheme in its own way."""
    return FileSystem.from_uri(re.sub("^dbfs:/+", "/dbfs/", re.sub("^s3[an]:", "s3:", root)))


def export_tree(files: DataFrame, root: str) -> DataFrame:
    """Write each row's ``content`` to ``root/<path>``, one file per path.

    Returns path and reason of the files that the file system refuses, such as
    those with over-long names.

    The executors write the files, on any file system that ``root`` names and
    every executor sees. A file gets its name once it is whole, so a task that is
    run again leaves no torn file.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base = _file_system(root)
        for batch in batches:
            for path, content in zip(batch.column("path"), batch.column("content")):
                target = f"{base}/{path.as_py()}"
                partial = f"{target.rpartition('/')[0]}/.{uuid4().hex}"
                try:
                    fs.create_dir(target.rpartition("/")[0], recursive=True)
                    with fs.open_output_stream(partial) as out:
                        out.write(content.as_py() or b"")
                    fs.move(partial, target)
                except OSError as error:
                    if error.errno not in (errno.ENAMETOOLONG, errno.EINVAL, errno.ENOTDIR, errno.EISDIR):
                        raise
                    yield pa.RecordBatch.from_pydict({"path": [path.as_py()], "reason": [os.strerror(error.errno)]})

    return cut_lineage(files.select("path", F.col("content").cast("binary").alias("content"))
                       .mapInArrow(write, "path string, reason string"))


def read_tree(paths: DataFrame, root: str) -> DataFrame:
    """path and text of the files ``root/<path>``.

    Files are opened by name: Spark's own readers skip names that begin with '_' or '.'.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base = _file_system(root)
        for batch in batches:
            for path in batch.column("path").to_pylist():
                with fs.open_input_stream(f"{base}/{path}") as file:
                    yield pa.RecordBatch.from_pydict({"path": [path], "text": [file.read().decode("utf-8")]})

    return paths.select("path").mapInArrow(read, "path string, text string")


def journal_files(entries: DataFrame) -> DataFrame:
    """Path and content of the journal as files; of entries with one name the last counts."""
    last = F.max_by("content", F.struct(F.col("seq"), -F.col("hop")))
    return entries.groupBy(F.col("name").alias("path")).agg(last.alias("content"))
