"""Column expressions over resource URIs.

All are built-in Spark expressions (regex, string and array functions), so they
stay inside whole-stage code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# --- RFC 3986 URI-reference syntax -------------------------------------------
# Non-ASCII characters are accepted anywhere a printable character may stand,
# except white space and control characters, which are rejected first.
# Written so that Java regular expressions and RE2 (DuckDB) read it alike.
_NON_ASCII = r"\x{80}-\x{10FFFF}"
_PCHAR = r"[A-Za-z0-9\-._~!$&'()*+,;=:@%" + _NON_ASCII + "]"
_PCHAR_NC = r"[A-Za-z0-9\-._~!$&'()*+,;=@%" + _NON_ASCII + "]"
_USERINFO = r"[A-Za-z0-9\-._~!$&'()*+,;=:%" + _NON_ASCII + "]"
_REGNAME = r"[A-Za-z0-9\-._~!$&'()*+,;=%" + _NON_ASCII + "]"
_AUTHORITY = (r"(?:" + _USERINFO + r"*@)?(?:\[[0-9A-Za-z:.\-_~!$&'()*+,;=]*\]|"
              + _REGNAME + r"*)(?::[0-9]*)?")
# Slashes may stand anywhere in a path, so one character class reads it: a group
# repeated for each segment would exhaust the stack on a path of many segments.
_PATH_CHAR = _PCHAR[:-1] + "/]"
_PATH_ABEMPTY = r"(?:/" + _PATH_CHAR + r"*)?"
_QUERY_FRAGMENT = (r"(?:\?[A-Za-z0-9\-._~!$&'()*+,;=:@%/?" + _NON_ASCII + r"]*)?"
                   r"(?:#[A-Za-z0-9\-._~!$&'()*+,;=:@%/?" + _NON_ASCII + r"]*)?")
_ABSOLUTE = (r"[A-Za-z][A-Za-z0-9+.\-]*:(?://" + _AUTHORITY + _PATH_ABEMPTY
             + r"|/(?:" + _PCHAR + r"+" + _PATH_ABEMPTY + r")?|" + _PCHAR + r"+"
             + _PATH_ABEMPTY + r")?")
_RELATIVE = (r"(?://" + _AUTHORITY + _PATH_ABEMPTY + r"|/(?:" + _PCHAR + r"+"
             + _PATH_ABEMPTY + r")?|" + _PCHAR_NC + r"+" + _PATH_ABEMPTY + r")?")
URI_REFERENCE_PATTERN = r"^(?:" + _ABSOLUTE + r"|" + _RELATIVE + r")" + _QUERY_FRAGMENT + r"$"
#: The common form of a valid URI: plain host and port, then ASCII path characters without '%'.
_PLAIN_URI = r"^[A-Za-z][A-Za-z0-9+.\-]*://[A-Za-z0-9.\-]*(?::[0-9]*)?(?:/[A-Za-z0-9\-._~!$&'()*+,;=:@/]*)?\z"
_FORBIDDEN_CHAR = r"[\p{Z}\p{Cc}\s]"
_BAD_PERCENT = r"%(?:[^0-9A-Fa-f]|[0-9A-Fa-f][^0-9A-Fa-f]|[0-9A-Fa-f]?$)"


def is_valid_uri(col: Column) -> Column:
    """True when ``col`` is a URI reference under RFC 3986 syntax.

    A space, a control character, '"', '<', '>', '\\', '^', '`', '{', '|', '}'
    or a '%' without two hex digits makes it invalid; '..', '?', '#', ':' and
    '%XX' do not. NULL stays NULL.
    """
    # The first test settles most URIs and reads them several times faster than the others.
    return col.rlike(_PLAIN_URI) | (~col.rlike(_FORBIDDEN_CHAR) & ~col.rlike(_BAD_PERCENT)
                                    & col.rlike(URI_REFERENCE_PATTERN))


def event_uri(base_url: Column, identifier: Column) -> Column:
    """base_url without any trailing '/', then the identifier, glued as is.

    NULL in either part gives NULL (never the text 'null').
    """
    return F.concat(F.rtrim(base_url, F.lit("/")), identifier)


def in_scope(candidate: Column, root: Column) -> Column:
    """True when ``candidate`` is ``root``, a path below it or a fragment of it.

    Plain text comparison: '%' and '_' are ordinary characters, so this is
    ``startswith`` and never ``LIKE``.
    """
    return ((candidate == root)
            | candidate.startswith(F.concat(root, F.lit("/")))
            | candidate.startswith(F.concat(root, F.lit("#"))))


def scope_roots(subject: Column) -> Column:
    """Every resource that has ``subject`` in scope: the subject itself and each
    prefix of it that ends just before a '/' or '#'.

    Lets "subject lies within a removed root" run as an equi-join on the root
    instead of a nested-loop join on ``startswith``.
    """
    cuts = F.filter(F.sequence(F.lit(2), F.greatest(F.length(subject), F.lit(2))),
                    lambda i: F.substring(subject, i, F.lit(1)).isin("/", "#"))
    return F.array_append(
        F.transform(cuts, lambda i: F.substring(subject, F.lit(1), i - 1)), subject)


def _without_dot_segments(path: Column) -> Column:
    """``path`` with its '.' and '..' segments applied."""
    parts = F.split(path, "/", -1)
    kept = F.aggregate(parts, F.array().cast("array<string>"), lambda seen, part: F.when(
        part == "..", F.slice(seen, 1, F.greatest(F.size(seen) - 1, F.lit(1)))).when(part == ".", seen)
        .otherwise(F.array_append(seen, part)))
    return F.concat(F.array_join(kept, "/"), F.when(F.element_at(parts, -1).isin(".", ".."), "/").otherwise(""))


def resolve_reference(reference: Column, base: Column) -> Column:
    """``reference`` as an absolute URI, read at ``base`` (RFC 3986); one with a scheme stays as it is."""
    scheme = r"^([A-Za-z][A-Za-z0-9+.\-]*:)"
    origin = F.regexp_extract(base, scheme + "?(//[^/?#]*)?", 0)
    path = F.regexp_extract(F.substring(base, F.length(origin) + 1, F.lit(1 << 30)), "^[^?#]*", 0)
    own_path = F.regexp_extract(reference, "^[^?#]*", 0)
    rest = F.substring(reference, F.length(own_path) + 1, F.lit(1 << 30))
    folder = F.when(path == "", "/").otherwise(F.regexp_extract(path, "^(.*/)?", 0))
    return (F.when(reference.rlike(scheme), reference)
            .when(reference.startswith("//"), F.concat(F.regexp_extract(base, scheme, 1), reference))
            .when((own_path == "") & reference.startswith("?"), F.concat(origin, path, reference))
            .when(own_path == "", F.concat(F.regexp_extract(base, "^[^#]*", 0), reference))
            .when(own_path.startswith("/"), F.concat(origin, _without_dot_segments(own_path), rest))
            .otherwise(F.concat(origin, _without_dot_segments(F.concat(folder, own_path)), rest)))


def last_describedby(link_headers: Column) -> Column:
    """IRI of the last Link header whose parameters include rel=describedby.

    The value may be quoted or not; spaces around ';' and '=' are ignored and
    'describedby' is matched exactly. NULL when there is none.
    """
    pattern = r'^\s*<([^>]*)>.*;\s*rel\s*=\s*(?:"describedby"|describedby)\s*(?:;.*)?$'
    matching = F.filter(link_headers, lambda h: h.rlike(pattern))
    return F.regexp_extract(F.try_element_at(matching, F.lit(-1)), pattern, 1)


def _sql_literal(pattern: str) -> str:
    return "'" + pattern.replace("'", "''") + "'"


def valid_uri_sql(column: str) -> str:
    """DuckDB SQL of ``is_valid_uri`` over ``column``, for SQL statements of the jobs."""
    return (f"(NOT regexp_matches({column}, {_sql_literal(_FORBIDDEN_CHAR)}) "
            f"AND NOT regexp_matches({column}, {_sql_literal(_BAD_PERCENT)}) "
            f"AND regexp_matches({column}, {_sql_literal(URI_REFERENCE_PATTERN)}))")
