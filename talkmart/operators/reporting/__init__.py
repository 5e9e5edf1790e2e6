"""Aggregations for the recurring report and the dashboard."""
