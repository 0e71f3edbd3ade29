"""Chairside: Spark jobs that build a warehouse, KPIs and models from dental clinic exports."""

__version__ = "0.1.0"
