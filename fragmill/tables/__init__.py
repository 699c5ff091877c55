"""Transformations that build the twelve warehouse tables from raw telemetry."""
