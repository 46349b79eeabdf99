"""Purchasing, stock and wholesale analytics for a beer importer, on Apache Spark."""

from hopledger.session import build_session
from hopledger.sources.releases import read_published
from hopledger.sources.scratch import temporary_tables
from hopledger.sources.tables import Tables, open_tables

__all__ = [
    "Tables",
    "build_session",
    "open_tables",
    "read_published",
    "temporary_tables",
]
