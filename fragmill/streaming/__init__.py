"""Structured Streaming jobs that incrementally update stored tables from telemetry files.

Ticks are relative to the start of each match and files can arrive months late, so there is no event
time to use for a watermark. The jobs retain their state indefinitely and never drop late rows.
Results do not depend on arrival order, micro-batch boundaries or restarts.
"""
