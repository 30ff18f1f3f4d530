"""Structured Streaming versions of the feed jobs.

Each job reads a feed as a file stream, keeps its progress in a checkpoint folder and can be
stopped and restarted at any point: stateless jobs append to Parquet through the file sink
(exactly once), stateful jobs write each micro-batch's changed groups under its batch id, so a
replayed batch replaces its own output instead of adding to it.
"""
