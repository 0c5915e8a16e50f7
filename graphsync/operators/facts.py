"""Per-resource facts that decide routing, and the parent cascade.

Everything a sink decision needs about a resource depends on the resource
alone (its current fetch, parsed graph and stored transform response), never
on the event. So the facts are computed once per uri, and each event only
joins one narrow row: the join input is one row per resource, whatever number
of events a hot resource receives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphsync.session import LoopState

FACT_COLUMNS = ["uri", "status", "found", "parse_error", "indexable", "cascades", "parent",
                "transform_subject", "transform_key", "response_status", "fields_ok",
                "fields_reason", "has_export", "n_triples"]


def resource_facts(profile: DataFrame, transform_results: DataFrame,
                   decoded: DataFrame) -> DataFrame:
    """Facts per current resource, including the state of its named fields.

    fields_reason is NULL when the resource has usable named fields, else
    'no_transform_key', 'transform_failed' or 'bad_fields'.
    """
    responses = (transform_results.select(F.col("subject").alias("transform_subject"),
                                          "transform_key", F.col("status").alias("response_status"))
                 .dropDuplicates(["transform_subject", "transform_key"]))
    decoded_ok = decoded.select(F.col("subject").alias("transform_subject"), "transform_key",
                                F.col("ok").alias("fields_ok"))
    joined = (profile.join(responses, ["transform_subject", "transform_key"], "left")
              .join(decoded_ok, ["transform_subject", "transform_key"], "left"))
    reason = (F.when(F.col("transform_key").isNull(), F.lit("no_transform_key"))
              .when(~F.coalesce(F.col("response_status") == 200, F.lit(False)),
                    F.lit("transform_failed"))
              .when(~F.coalesce(F.col("fields_ok"), F.lit(False)), F.lit("bad_fields")))
    return joined.withColumn("fields_reason", reason).select(*FACT_COLUMNS)


def cascade_chains(origins: DataFrame, facts: DataFrame) -> DataFrame:
    """Parent chain of each origin resource that cascades.

    ``origins`` holds the uris that receive found upserts. The chain starts at
    an origin that is found, a binary outside the system area and has a parent;
    it goes on while the parent is found and again such a binary, and stops
    before a uri already on the chain. Returns (origin, hop, uri, child), hop
    counting from 1. Each round is one join of the frontier with the cascading
    binaries; lineage is cut every few rounds so a lost executor redoes few rounds.
    """
    links = facts.where(F.col("found") & F.col("cascades") & F.col("parent").isNotNull()
                        & (F.col("parent") != F.col("uri"))).select(
        F.col("uri").alias("child"), F.col("parent").alias("next"))
    start = (origins.select("uri").distinct().join(links, F.col("uri") == F.col("child"))
             .select(F.col("uri").alias("origin"), F.lit(1).alias("hop"),
                     F.col("next").alias("uri"), F.col("child"),
                     F.array(F.col("child"), F.col("next")).alias("path")))
    loop = LoopState()
    start = loop.settle(start, "frontier")
    result = loop.settle(start.drop("path"), "result")
    loop.last_count = result.count()
    frontier = start
    while loop.last_count > 0:
        step = (frontier.drop("child").join(links, F.col("uri") == F.col("child"))
                .where(~F.array_contains(F.col("path"), F.col("next")))
                .select("origin", (F.col("hop") + 1).alias("hop"), F.col("next").alias("uri"),
                        "child", F.array_append(F.col("path"), F.col("next")).alias("path")))
        frontier = loop.settle(step, "frontier")
        found = loop.last_count
        if found:
            result = loop.settle(result.unionByName(frontier.drop("path")), "result")
        loop.last_count = found
    return result
