"""Incremental jobs on Structured Streaming.

Every stream keeps its progress in a checkpoint folder, so a stopped or restarted run resumes
where it left off; outputs are either a file sink (exactly once through its commit log) or
idempotent per-micro-batch writes keyed by the batch id.
"""
