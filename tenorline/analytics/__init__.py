"""Market analytics on the long-format settlements table and the published history."""
