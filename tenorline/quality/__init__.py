"""Data quality reports for captures, snapshots, prices and published curves."""
