"""Text corpus preprocessing for LLM training: filtering, deduplication and sequence packing.

Nothing else in the library depends on this subpackage.
"""
