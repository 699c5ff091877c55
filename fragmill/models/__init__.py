"""Machine learning models and pattern mining for telemetry data."""
