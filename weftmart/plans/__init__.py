"""Multi-step jobs that modify stored data: loads, merges, exports and the daily refresh."""
