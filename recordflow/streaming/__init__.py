"""Structured Streaming jobs that incrementally ingest files from input directories.

Each call processes the available files and returns. Calling it again with the same ``state_dir``,
after a completed run or a crash, resumes from the checkpoint. No job uses a watermark, so late
rows are never dropped.
"""
