"""A PySpark warehouse and analytics library for team-shooter match telemetry."""

__version__ = "0.1.0"
