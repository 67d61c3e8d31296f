"""Structured Streaming jobs: continuous ingest with per-device state, a live monitor, and the
periodic re-run of preprocessing over a look-back."""
