"""Spark jobs that turn an online shop's raw documents into warehouse and marketing tables."""

__version__ = "0.1.0"
