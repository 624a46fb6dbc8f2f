"""Structured Streaming jobs that ingest files from a landing folder.

Each job has a ``start_`` function, which takes the stream and an output folder, and a ``read_``
function that returns its current result. Every micro-batch is published as an edition (a version
of the output) numbered by its batch id, so replaying a batch after a failure is idempotent. The
jobs use no watermarks because data can arrive more than a year late and must never be dropped.
"""
