"""Structured Streaming jobs: requests, envelopes and transcripts as they arrive.

Sources are folders of files (a landing area) read with declared schemas.
Every query keeps its progress in a checkpoint folder, so a stopped query
resumes where it left off; sinks are either Spark's file sink (exactly once
through its commit log) or per-batch folders overwritten on replay.
"""
