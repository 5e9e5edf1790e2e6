"""Ingestion of raw listings, API responses and caption lines into validated warehouse rows."""
