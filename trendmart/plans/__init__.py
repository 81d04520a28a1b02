"""Batch jobs that write data: extract, publish, load and warehouse maintenance."""
