"""Structured Streaming versions of the jobs and some reports, run on incoming capture files.

Each `start_` function takes a stream of capture rows, such as `CaptureArchive.stream`, and a
`StreamRun`. Capture files can arrive days late and no rows may be dropped, so these queries do
not use watermarks. Instead, per-row state is kept small and stored in RocksDB.
"""
