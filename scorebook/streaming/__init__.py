"""Structured Streaming jobs: the feed and warehouse kept current as rows land.

Every job reads its source as a file stream with a fixed schema, keeps progress
in a checkpoint folder, and is run with ``availableNow`` by default, so one call
processes everything landed so far and stops; calling it again resumes from the
checkpoint without losing or repeating rows.
"""
