"""Profiling and cleaning of the metadata export."""
