"""Idempotent writers. Any write can be retried after a failure without losing or duplicating rows."""
