"""Vocabulary and defaults shared by every job.

All IRIs are parameters: a repository with another vocabulary passes its own
``Vocabulary``. The defaults are the terms the stored tables use.
"""

from __future__ import annotations

from dataclasses import dataclass

RDF_TYPE = "http://www.w3.org/1999/02/22-rdf-syntax-ns#type"
XSD = "http://www.w3.org/2001/XMLSchema#"


@dataclass(frozen=True)
class Vocabulary:
    """IRIs and markers the indexer recognises.

    repo, ix: the repository and indexing namespaces.
    removal_type: event type of a deleted resource.
    indexable_type: rdf:type that opens the indexing gate.
    transform_predicate: names the field transform of a resource.
    binary_type: rdf:type of a binary's description; its upsert cascades to the parent.
    parent_predicate, contains_predicate: containment, upward and downward.
    metadata_suffix: path segment of a binary's description resource.
    system_marker: resources whose URI holds it never cascade.
    root: the repository root, start of a full rebuild.
    """

    repo: str = "http://vocab.example.net/repository#"
    ix: str = "http://vocab.example.net/indexing#"
    contains_predicate: str = "http://www.w3.org/ns/ldp#contains"
    metadata_suffix: str = "svc:metadata"
    system_marker: str = "/svc:system/"
    root: str = "http://repo.example.net:8080/rest"

    @property
    def removal_type(self) -> str:
        return self.repo + "NODE_REMOVED"

    @property
    def indexable_type(self) -> str:
        return self.ix + "Indexable"

    @property
    def transform_predicate(self) -> str:
        return self.ix + "hasIndexingTransformation"

    @property
    def binary_type(self) -> str:
        return self.repo + "NonRdfSourceDescription"

    @property
    def parent_predicate(self) -> str:
        return self.repo + "hasParent"

    @property
    def rdf_type(self) -> str:
        return RDF_TYPE


DEFAULT_VOCABULARY = Vocabulary()

# Content kinds a sink may declare, as the indexer configuration names them.
NAMEDFIELDS = "NAMEDFIELDS"
RDF = "RDF"
JCRXML = "JCRXML_PERSISTENCE"
NO_CONTENT = "NO_CONTENT"

# Sink families whose state is keyed by resource, so only the last action per
# (indexer, uri) matters to them.
KEYED_TARGETS = ("search", "bulk", "rdf_file", "xml_file")
# Sink families that write files and so refuse ids ending in '/'.
FILE_TARGETS = ("journal", "rdf_file", "xml_file")
