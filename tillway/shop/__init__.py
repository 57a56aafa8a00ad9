"""Shop feed: JSON transaction ingestion, data lake and dashboard."""
