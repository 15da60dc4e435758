"""Readers: tables, landed files, topic logs, generated and user-defined sources."""
