"""Data quality checks on telemetry and on the assumptions the warehouse makes about it."""
