"""Sources: delimited files, ZIP deliveries, the manifest and stored tables."""
from pricetrail.sources.manifest import pending_sources, read_manifest_json, source_format

__all__ = [
    "pending_sources",
    "read_manifest_json",
    "source_format",
]
