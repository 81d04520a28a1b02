"""Exact nearest-neighbour search by inner product, using an impact-ordered index."""
