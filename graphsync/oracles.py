"""SQL statements (DuckDB dialect) that restate what some jobs return.

Each statement reads the stored tables as views named after them. They are
independent checks of the Spark jobs: tests run both and compare.
"""

from graphsync.operators.events import (CLASSIFY_EVENTS_SQL, DECODE_EVENTS_SQL,
                                        DISTINCT_MESSAGES_SQL, EVENT_URI_SQL,
                                        EVENTS_PER_RESOURCE_SQL, REDELIVERY_REPORT_SQL,
                                        REJECT_MALFORMED_EVENTS_SQL)
from graphsync.operators.search import SEARCH_TERM_SQL
from graphsync.operators.triples import (COUNT_DESCRIBED_TRIPLES_SQL, DESCRIBE_SQL,
                                         MATCH_TRIPLES_SQL, REMOVAL_SCOPE_LINKED_SQL,
                                         REMOVAL_SCOPE_SUBTREE_SQL, URI_IN_SCOPE_SQL, scope_sql)
from graphsync.sources.resources import CURRENT_RESOURCES_SQL, FETCH_XML_EXPORTS_SQL

ORACLE_SQL = {
    "read_change_events": DISTINCT_MESSAGES_SQL,
    "event_uri": EVENT_URI_SQL,
    "redelivery_report": REDELIVERY_REPORT_SQL,
    "current_resources": CURRENT_RESOURCES_SQL,
    "fetch_xml_exports": FETCH_XML_EXPORTS_SQL,
    "uri_in_scope": URI_IN_SCOPE_SQL,
    "match_triples": MATCH_TRIPLES_SQL,
    "reject_malformed_events": REJECT_MALFORMED_EVENTS_SQL,
    "decode_events": DECODE_EVENTS_SQL,
    "classify_events": CLASSIFY_EVENTS_SQL,
    "events_per_resource": EVENTS_PER_RESOURCE_SQL,
    "describe": scope_sql(DESCRIBE_SQL, DECODE_EVENTS_SQL),
    "count_described_triples": scope_sql(COUNT_DESCRIBED_TRIPLES_SQL, DECODE_EVENTS_SQL),
    "removal_scope_linked": scope_sql(REMOVAL_SCOPE_LINKED_SQL, DECODE_EVENTS_SQL),
    "removal_scope_subtree": scope_sql(REMOVAL_SCOPE_SUBTREE_SQL, DECODE_EVENTS_SQL),
    "search_term": SEARCH_TERM_SQL,
}
