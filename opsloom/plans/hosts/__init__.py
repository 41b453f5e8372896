"""Snapshots of each host's memory, disks and processes."""
