"""File layout of the archives and journal: paths and entry names.

Both are built-in string and array expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


#: A '.' or '..' among the segments of what follows the '//'; in the host part ':' separates too.
_DOT_SEGMENT = r"^(?:[^/]*:)?\.\.?(?:[:/]|\z)|/\.\.?(?:/|\z)"


def has_archive_path(uri: Column) -> Column:
    """Whether ``archive_path`` gives a path: the uri has a '//', then no '.' or '..' segment."""
    start = F.instr(uri, "//")
    # A '.' begins a segment only after '/' or ':', and a plain search for these costs far less than the pattern.
    dotted = uri.contains("/.") | uri.contains(":.")
    return (start > 0) & ~(dotted & F.substring(uri, start + 2, F.lit(1 << 30)).rlike(_DOT_SEGMENT))


def archive_path(uri: Column, extension: Column | str) -> Column:
    """Relative file path of a resource in an archive tree.

    Everything through the first '//' is dropped; in the host part every ':'
    becomes '/' (so host:port gives host/port); blank directories are dropped;
    each segment is form-encoded (an existing '%3A' becomes '%253A', '+'
    becomes '%2B', space becomes '+'); the extension is appended. '?' and '#'
    are ordinary characters. NULL when the uri has no '//' or holds a '.' or
    '..' segment.
    """
    ext = F.lit(extension) if isinstance(extension, str) else extension
    start = F.instr(uri, "//")
    rest = F.substring(uri, start + 2, F.lit(1 << 30))
    slash = F.instr(rest, "/")
    host = F.regexp_replace(F.when(slash > 0, F.substring(rest, F.lit(1), slash - 1))
                            .otherwise(rest), ":", "/")
    tail = F.when(slash > 0, F.substring(rest, slash + 1, F.lit(1 << 30))).otherwise(F.lit(""))
    full = F.concat(host, F.lit("/"), tail)
    parts = F.split(full, "/", -1)
    dirs = F.filter(F.slice(parts, 1, F.size(parts) - 1), lambda s: F.trim(s) != "")
    leaf = F.element_at(parts, -1)
    path = F.concat(F.array_join(F.transform(dirs, lambda s: F.url_encode(s)), "/"),
                    F.lit("/"), F.url_encode(leaf), ext)
    return F.when(has_archive_path(uri), path)


def journal_name(uri: Column, ts: Column) -> Column:
    """Journal entry name: the part after the last '/', '@', then ts in UTC as yyyyMMddHHmmss."""
    utc = F.to_utc_timestamp(ts, F.current_timezone())
    return F.concat(F.substring_index(uri, "/", -1), F.lit("@"),
                    F.date_format(utc, "yyyyMMddHHmmss"))
