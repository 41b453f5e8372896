"""Input readers and output table storage."""
