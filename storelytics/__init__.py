"""Spark-based sales and customer analytics for a digital download store."""

from storelytics.session import build_session
from storelytics.sources.schemas import SchemaError
from storelytics.sources.store import Store
from storelytics.sources.tables import StoredTable

__all__ = ["SchemaError", "Store", "StoredTable", "build_session"]
