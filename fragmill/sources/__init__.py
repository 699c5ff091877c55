"""Discover and decode recordings, and read the decoded telemetry."""
