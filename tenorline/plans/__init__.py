"""Batch jobs that connect operators to sinks. Every job is safe to rerun after an interruption."""
