"""Near-duplicate document detection using b-bit MinHash and a multi-index Hamming join."""
