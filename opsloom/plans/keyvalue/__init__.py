"""Reconstruct each host's key-value store from its command log."""
