"""DataFrame transformations. Each processes all feeds and dates in one query plan and writes no output."""
