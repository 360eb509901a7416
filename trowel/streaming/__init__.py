"""Streaming jobs that incrementally update stored results.

Rows can arrive months late and must still count toward their event date, so these jobs do not use watermarks. Each run
processes the available data and stops; rerunning with the same ``store_dir`` resumes from the checkpoint. A job only
tracks the tables it streams. If another table changes, such as locations, restart the job with a new store.
"""
