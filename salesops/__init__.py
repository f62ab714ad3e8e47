"""Spark jobs that keep a restaurant chain's sales warehouse, CRM and finance system in sync."""

__version__ = "0.1.0"
