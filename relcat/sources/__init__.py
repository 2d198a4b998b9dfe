"""Readers and writers: stored snapshots, exchanged JSON and YAML documents, artifact listings."""
