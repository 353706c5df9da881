"""Incremental jobs over line files that keep arriving.

Each job reads a folder (or file) of line tables with a file stream source,
keeps its running state in Spark's state store or in versioned Parquet
snapshots, and resumes from its checkpoint location after a stop without
counting a line twice. Results are written by ``foreachBatch`` as versioned
snapshots ``<output>/v=<n>``: batch n reads version n and writes version
n + 1, so a batch replayed after a failure rewrites the same version.
"""
