"""Streaming queries that keep a ``Database`` up to date.

Late rows are never dropped, and the final tables do not depend on how the input is batched.
Each micro-batch is committed as a step of its target tables, so replays are idempotent.
"""
