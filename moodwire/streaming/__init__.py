"""Continuous jobs on Structured Streaming: scoring landed posts into the log,
and keeping the series, snapshot, archive and rejects current from the log."""
