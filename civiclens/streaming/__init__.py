"""Structured Streaming jobs: case-version upserts with monthly counts, crime
group anchors, and housing snapshots processed as they land.

Every job checkpoints its progress under a caller-given folder and commits
its tables as versions (see ``civiclens.sources.served``), so a stopped job
resumes with no row lost or applied twice in effect.
"""
