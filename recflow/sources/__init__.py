"""Schemas, readers, stream readers and the table store."""
from recflow.sources.files import TableFolder, read_products, read_reviews
from recflow.sources.store import TableStore, export_json, query_tables

__all__ = ["TableFolder", "TableStore", "export_json", "query_tables",
           "read_products", "read_reviews"]
