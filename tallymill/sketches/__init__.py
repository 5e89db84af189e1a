"""Approximate queries backed by compact data sketches."""
