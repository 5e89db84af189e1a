"""Tallymill: clean, load, audit and report on payment transactions with Apache Spark."""

__version__ = "0.1.0"
