"""Batch jobs: extraction, curation, history tracking, compaction and publishing."""
