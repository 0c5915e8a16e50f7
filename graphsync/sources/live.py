"""Fetch resources from a live repository: the stored ``resources`` table, built
over HTTP.

Per resource: a HEAD request for its Link headers, then a GET (as Turtle) of
the last ``describedby`` target, or of the resource itself. Any status but 200
is kept as the row's status with no body, so the lookup fails downstream as a
dead letter; nothing is retried. The HTTP client is injected as a transport
factory, called once per partition (one connection pool per task), so the job
runs with any client and tests run with an in-process fake.
"""

from __future__ import annotations

import datetime as dt
import re
import sys
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from graphsync.sources.tables import RESOURCES

# transport(method, url) -> (status, link header values, content type, body text)
Transport = Callable[[str, str], tuple[int, list[str], str | None, str | None]]

_DESCRIBEDBY = re.compile(r'^\s*<([^>]*)>.*;\s*rel\s*=\s*(?:"describedby"|describedby)\s*(?:;.*)?$')

_ARROW_SCHEMA = pa.schema([
    ("uri", pa.string()), ("fetched_at", pa.timestamp("us", tz="UTC")), ("status", pa.int32()),
    ("link_headers", pa.list_(pa.string())), ("content_type", pa.string()),
    ("rdf_body", pa.string()), ("xml_export", pa.binary()),
])


# Ship this module's code with the job, so executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _guarded(transport: Transport) -> Transport:
    """A transport whose failed connections give an answer without a status."""
    def ask(method: str, url: str):
        try:
            return transport(method, url)
        except Exception:  # whatever the client raises, one resource must not end the job
            return None, None, None, None
    return ask


def _fetch_one(transport: Transport, uri: str) -> dict:
    status, links, _, _ = transport("HEAD", uri)
    row = {"uri": uri, "fetched_at": dt.datetime.now(dt.timezone.utc), "status": status,
           "link_headers": links, "content_type": None, "rdf_body": None, "xml_export": None}
    if status != 200:
        return row
    targets = [m.group(1) for m in (_DESCRIBEDBY.match(h) for h in links or []) if m]
    status, _, content_type, body = transport("GET", targets[-1] if targets else uri)
    row.update(status=status, content_type=content_type, rdf_body=body if status == 200 else None)
    return row


def fetch_resources(uris: DataFrame, transport_factory: Callable[[], Transport]) -> DataFrame:
    """Fetch every distinct ``uri`` of ``uris`` and return rows of the resources table.

    A connection that fails gives a row with a NULL status.
    """
    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        transport = _guarded(transport_factory())
        for batch in batches:
            rows = [_fetch_one(transport, u) for u in batch.column("uri").to_pylist()]
            yield pa.RecordBatch.from_pylist(rows, schema=_ARROW_SCHEMA)

    return uris.select("uri").distinct().mapInArrow(fetch, RESOURCES)
