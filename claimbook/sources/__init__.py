"""Source tables, their declared types, and publishing of models."""

from claimbook.sources.schemas import MONEY, MONEY_SUM, SOURCE_SCHEMAS, SOURCE_TABLES
from claimbook.sources.sinks import publish_table, publish_view, published, shared_dir, stored
from claimbook.sources.tables import Sources, conform, read_source

__all__ = [
    "MONEY",
    "MONEY_SUM",
    "SOURCE_SCHEMAS",
    "SOURCE_TABLES",
    "Sources",
    "conform",
    "publish_table",
    "published",
    "publish_view",
    "read_source",
    "shared_dir",
    "stored",
]
