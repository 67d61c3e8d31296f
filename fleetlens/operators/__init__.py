"""DataFrame operators of the ingest, preprocess and monitor jobs."""
