"""Where data comes from: stored tables, broker streams and the registry document."""

from agroflux.sources.feed_records import FEED_RECORD_SCHEMA, read_feed_records, read_feed_stream
from agroflux.sources.registry import REGISTRY_SCHEMA, read_registry_json, write_registry_json
from agroflux.sources.tables import TableSet

__all__ = [
    "FEED_RECORD_SCHEMA",
    "REGISTRY_SCHEMA",
    "TableSet",
    "read_feed_records",
    "read_feed_stream",
    "read_registry_json",
    "write_registry_json",
]
