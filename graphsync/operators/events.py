"""Decode the raw change stream into ordered, well-formed resource events.

The broker may redeliver a message (an exact copy, a few rows later). Copies
share their ``seq``, so de-duplicating on ``seq`` hashes on one long column,
which spreads evenly even when one resource receives a large share of all
changes (hashing on the resource would send all of them to one task).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphsync.config import DEFAULT_VOCABULARY, Vocabulary
from graphsync.functions.uris import event_uri, is_valid_uri, valid_uri_sql

MESSAGE_COLUMNS = ["message_id", "seq", "ts", "base_url", "identifier",
                   "event_type", "properties", "user_name"]


def distinct_messages(messages: DataFrame) -> DataFrame:
    """One row per delivered message, copies collapsed, columns unchanged.

    Works on a batch or, inside ``foreachBatch``, on one micro-batch.
    """
    return messages.select(*MESSAGE_COLUMNS).dropDuplicates(["seq", "message_id"])


def with_uri(messages: DataFrame) -> DataFrame:
    """Add the resource URI built from base_url and identifier."""
    return messages.withColumn("uri", event_uri(F.col("base_url"), F.col("identifier")))


def with_rejection(messages: DataFrame) -> DataFrame:
    """Add ``reason``: 'missing_header', 'invalid_uri' or NULL for a good message."""
    return with_uri(messages).withColumn(
        "reason",
        F.when(F.col("base_url").isNull() | F.col("identifier").isNull(), F.lit("missing_header"))
        .when(~is_valid_uri(F.col("uri")), F.lit("invalid_uri")))


def reject_malformed(messages: DataFrame) -> DataFrame:
    """Messages whose URI cannot be built or does not parse, with the reason."""
    return (with_rejection(messages).where(F.col("reason").isNotNull())
            .select("seq", "message_id", "uri", "reason"))


def classify(messages: DataFrame, vocab: Vocabulary = DEFAULT_VOCABULARY) -> DataFrame:
    """Add ``op``: 'remove' exactly when event_type is the removal IRI, else 'upsert'.

    A NULL type, a short or lower-case spelling and a comma-joined list are upserts.
    """
    return messages.withColumn(
        "op", F.when(F.col("event_type").eqNullSafe(F.lit(vocab.removal_type)), F.lit("remove"))
        .otherwise(F.lit("upsert")))


def judge(distinct: DataFrame, vocab: Vocabulary = DEFAULT_VOCABULARY) -> DataFrame:
    """Every distinct message as seq, ts, uri, op and the ``reason`` to reject it, NULL for a good one."""
    return classify(with_rejection(distinct), vocab).select("seq", "ts", "uri", "op", "reason")


def well_formed(judged: DataFrame) -> DataFrame:
    """The events (seq, ts, uri, op) among judged messages."""
    return judged.where(F.col("reason").isNull()).drop("reason")


def decode(distinct: DataFrame, vocab: Vocabulary = DEFAULT_VOCABULARY) -> DataFrame:
    """Well-formed events (seq, ts, uri, op) from distinct messages."""
    return well_formed(judge(distinct, vocab))


def decode_events(messages: DataFrame, vocab: Vocabulary = DEFAULT_VOCABULARY) -> DataFrame:
    """Raw messages to well-formed events: de-duplicate, build the URI, drop malformed."""
    return decode(distinct_messages(messages), vocab)


def message_dead_letters(judged: DataFrame) -> DataFrame:
    """Dead-letter rows (seq, hop, uri, indexer, reason) for the malformed among judged messages."""
    return (judged.where(F.col("reason").isNotNull())
            .select("seq", F.lit(None).cast("int").alias("hop"), "uri",
                    F.lit(None).cast("string").alias("indexer"), "reason"))


def redelivery_report(messages: DataFrame) -> DataFrame:
    """Messages delivered more than once, with their number of deliveries.

    Counting per message_id is a partial aggregation: copies are combined on
    the map side before the shuffle.
    """
    return (messages.groupBy("message_id")
            .agg(F.min("seq").alias("seq"), F.count(F.lit(1)).alias("deliveries"))
            .where(F.col("deliveries") > 1)
            .select("message_id", "seq", "deliveries"))


def events_per_resource(events: DataFrame) -> DataFrame:
    """Upserts, removals and the seq range of each resource's events.

    The map-side partial aggregate collapses a hot resource's events inside
    each task, so the shuffle carries one row per (task, uri), not one per event.
    """
    return (events.groupBy("uri")
            .agg(F.count(F.when(F.col("op") == "upsert", 1)).alias("upserts"),
                 F.count(F.when(F.col("op") == "remove", 1)).alias("removals"),
                 F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq")))


# --- SQL statements of the same results, for DuckDB over the stored tables ------
# They restate the rules above in plain SQL and serve as independent checks.

DISTINCT_MESSAGES_SQL = "SELECT DISTINCT * FROM change_messages"

EVENT_URI_SQL = f"""
SELECT seq, regexp_replace(base_url, '/+$', '') || identifier AS uri
FROM ({DISTINCT_MESSAGES_SQL})
"""

REDELIVERY_REPORT_SQL = """
SELECT message_id, min(seq) AS seq, count(*) AS deliveries
FROM change_messages GROUP BY message_id HAVING count(*) > 1
"""

_BUILT_URIS_SQL = f"""
SELECT *, regexp_replace(base_url, '/+$', '') || identifier AS uri
FROM ({DISTINCT_MESSAGES_SQL})
"""

REJECT_MALFORMED_EVENTS_SQL = f"""
SELECT seq, message_id, uri,
       CASE WHEN base_url IS NULL OR identifier IS NULL THEN 'missing_header'
            ELSE 'invalid_uri' END AS reason
FROM ({_BUILT_URIS_SQL})
WHERE base_url IS NULL OR identifier IS NULL OR NOT {valid_uri_sql('uri')}
"""

DECODE_EVENTS_SQL = f"""
SELECT seq, ts, uri,
       CASE WHEN event_type = '{DEFAULT_VOCABULARY.removal_type}' THEN 'remove'
            ELSE 'upsert' END AS op
FROM ({_BUILT_URIS_SQL})
WHERE base_url IS NOT NULL AND identifier IS NOT NULL AND {valid_uri_sql('uri')}
"""

CLASSIFY_EVENTS_SQL = f"SELECT seq, uri, op FROM ({DECODE_EVENTS_SQL})"

EVENTS_PER_RESOURCE_SQL = f"""
SELECT uri, count(*) FILTER (WHERE op = 'upsert') AS upserts,
       count(*) FILTER (WHERE op = 'remove') AS removals,
       min(seq) AS first_seq, max(seq) AS last_seq
FROM ({DECODE_EVENTS_SQL}) GROUP BY uri
"""
