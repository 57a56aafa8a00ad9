"""Metrics that compare two feeds."""
