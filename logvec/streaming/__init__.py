"""Structured Streaming jobs: feeds, rollup changelogs, landings and sessions.

Every job takes a streaming DataFrame (or a source path), a sink path and a
checkpoint folder; sinks are exactly-once: the file sink, or ``foreachBatch``
writes that replace their own batch on replay.
"""
