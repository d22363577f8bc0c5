"""Structured Streaming jobs.

Each ``start_*`` function takes a stream and an output directory and returns the running query. The
checkpoint is stored in that directory and writes are idempotent, so restarting on the same
directory resumes without losing or duplicating rows. With an ``interval`` the query keeps running;
without one it processes the available data and stops. Each ``stream_*`` job does the latter on the
input tables and returns the persisted result.
"""
