"""Vehicle trip pipeline: JSON ingestion, data lake, dashboard, alerts and models."""
