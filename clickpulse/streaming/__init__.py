"""Structured Streaming jobs that keep Silver and the metric tables fresh as files land."""
