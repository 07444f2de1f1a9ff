"""Structured Streaming jobs over trip and venue export files as they land.

Every job reads a landing folder with a file stream source, keeps its
progress in a checkpoint folder, and writes through a sink that makes a
replayed micro-batch harmless, so a job can be stopped at any point and
restarted with the same checkpoint without losing or repeating rows.
"""
