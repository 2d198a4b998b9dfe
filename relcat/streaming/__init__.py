"""Structured Streaming jobs: commit ingestion, nightly build commits, the artifact index
and patch requests, each restartable from its checkpoint without loss or duplicates."""
