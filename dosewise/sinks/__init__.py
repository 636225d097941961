"""Document-collection and table writers."""

from dosewise.sinks.collections import CollectionStore, read_collection, write_collection

__all__ = ["CollectionStore", "read_collection", "write_collection"]
