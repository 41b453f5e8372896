"""Reusable, dataset-agnostic DataFrame transformations."""
