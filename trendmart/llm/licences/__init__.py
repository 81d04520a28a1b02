"""Licence notice detection using a positional index of rare words and only native Spark expressions."""
