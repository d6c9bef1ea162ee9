"""Structured Streaming jobs over export files arriving in a folder.

Each job reads new files as they land, applies the same rules as the batch
jobs, and records its progress in a checkpoint folder, so a stopped job
restarts where it left off without losing or repeating rows.
"""
