"""Structured Streaming versions of the medallion layers.

Each job takes a streaming DataFrame, starts a query and returns it. Progress and state are
checkpointed and the sink is idempotent, so after any stop or failure the same call resumes without
losing or duplicating rows.
"""
