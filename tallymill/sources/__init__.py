"""Readers and writers for input tables, CSV deliveries, run folders and the warehouse."""
