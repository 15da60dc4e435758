"""Sinks: labelled text lines, topic messages, exactly-once files and key-value upserts."""
