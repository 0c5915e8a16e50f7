"""The core jobs run over the odd copy of the tables (nulls, repeated rows and
repeated keys) and keep their keys unique."""

from __future__ import annotations

import os

from graphsync import jobs


def _unique(df, keys):
    return df.count() == df.dropDuplicates(keys).count()


def test_core_jobs_keep_their_keys_on_odd_tables(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    assert _unique(jobs.read_change_events(spark, folder), ["seq"])
    assert _unique(jobs.current_resources(spark, folder), ["uri"])
    assert _unique(jobs.route_to_sinks(spark, folder), ["seq", "hop", "indexer"])
    assert _unique(jobs.latest_action(spark, folder), ["indexer", "uri"])
    assert _unique(jobs.search_index_from_empty(spark, folder), ["doc_id", "field", "pos"])
    assert _unique(jobs.dead_letters(spark, folder), ["seq", "hop", "indexer", "reason"])
