"""Batch and streaming PySpark analytics for sales, shop and trip data in a Parquet data lake."""
