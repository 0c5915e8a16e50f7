"""graphsync: keep triple, search and archive indexes of a linked-data repository
up to date from its stream of change events, as Spark DataFrame jobs.

Every step is a ``DataFrame -> DataFrame`` function, so the same code serves a
one-off batch over a stored change log and a Structured Streaming query.
"""

from graphsync.config import Vocabulary

__all__ = ["Vocabulary"]
