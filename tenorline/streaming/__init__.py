"""Streaming jobs that incrementally update stored tables as quote lines, files and pages arrive.

Corrections can arrive weeks late, so no job uses a watermark. State is stored in tables partitioned
by feed bucket and date, and each micro-batch reads only the affected partitions. Batches are
idempotent, so results do not depend on arrival order, batch boundaries or restarts.
"""
