"""Structured Streaming versions of the usage, ticket and churn aggregates.

Every streaming job reads a raw table as a file stream, keeps its state in
Spark's checkpoint (watermarked aggregation or de-duplication) or in a
versioned results table, and can be stopped and restarted from its
checkpoint without losing or double-counting rows.
"""
