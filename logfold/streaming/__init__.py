"""Restartable streaming jobs: entry points, per-key state functions and exactly-once sinks."""
