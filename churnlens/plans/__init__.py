"""Batch plans: the staged monthly refresh and the incremental master refresh."""
