"""Whole jobs composed from the operators: ingest, preprocess and the reports."""
