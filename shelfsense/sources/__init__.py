"""Reading and writing the relevance tables."""

from shelfsense.sources.tables import SCHEMAS, read_table

__all__ = ["SCHEMAS", "read_table"]
