"""Counting, storing and packing the tokens of a byte-level BPE vocabulary."""
