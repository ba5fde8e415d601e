"""Intermediate tables in the storage that all executors share."""

from clickpulse.sources.lake import shared_path, stored

__all__ = ["shared_path", "stored"]
