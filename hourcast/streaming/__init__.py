"""Structured Streaming jobs that ingest files from landing folders.

A job processes the available files, checkpoints its progress and stops; the next run reads only
new files. Given a trigger ``interval`` such as ``"5 minutes"``, it keeps running instead. Data can
arrive weeks late and must still be processed, so no watermarks are used. A job's checkpoint and
tables must stay in sync: always reset them together.
"""
