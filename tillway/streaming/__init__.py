"""Structured Streaming building blocks: triggers, exactly-once sinks and live views."""
