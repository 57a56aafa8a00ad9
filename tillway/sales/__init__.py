"""Batch cleaning and aggregation of sales CSV exports."""
