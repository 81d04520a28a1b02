"""Detect and redact personal data (PII) and the terms that reveal it, using only native Spark expressions."""
