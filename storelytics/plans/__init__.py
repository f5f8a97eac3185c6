"""Joins and aggregations over the store's tables that are shared by several reports."""
