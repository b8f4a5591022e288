"""Jobs that write to a ``Database``.

Each job takes a run name and is idempotent for that name: rerunning it resumes the run and skips
completed steps. A new name starts a new run against the current table state.
"""
