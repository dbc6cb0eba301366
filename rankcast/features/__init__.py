"""Pre-race features derived from cleaned results."""
