"""Structured Streaming versions of the loads, audits and reports.

Each job takes a stream and a folder for its tables and checkpoint, and returns the running query.
When restarted with the same folder, it resumes with exactly-once semantics. No watermarks are
used, so late-arriving rows are always processed.
"""
