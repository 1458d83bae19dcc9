"""Text corpus preprocessing for language model training: scoring, filtering, deduplication, packing and sharding.

Operators take a DataFrame with ``doc_id`` and ``text`` and read no other column unless an argument names it, so
extra columns cannot cause name collisions. Documents are always processed whole. Task memory is bounded by a
constant plus a multiple of the size of the task's longest document.
"""
