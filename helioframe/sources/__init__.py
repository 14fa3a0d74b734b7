"""Readers and writers: raw tables, report text, event-service CSV, sensor files, sinks."""
