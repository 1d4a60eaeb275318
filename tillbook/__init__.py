"""Tillbook: load, validate, store and analyse a retail chain's orders on Apache Spark."""

__version__ = "0.1.0"
