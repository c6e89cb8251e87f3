"""Readers for the input tables and for the raw folders and files they describe."""
