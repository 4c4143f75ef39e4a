"""Structured Streaming scorers for scoring requests and uploaded flow rows.

Every stream checkpoints its progress and state, and writes each
micro-batch's output once under its batch id, so a batch that is re-run after
a stop or a lost executor adds nothing: results are exactly-once whatever the
stops and restarts.
"""
