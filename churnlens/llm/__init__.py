"""Training-text preparation on Spark: scoring, deduplication, decontamination, packing,
archives, tool-call logs, token counts and personal data.

Every operator takes DataFrames and returns DataFrames. ``jobs`` applies each of them to
the whole of its table; the rest of the library does not depend on this subpackage.
"""
