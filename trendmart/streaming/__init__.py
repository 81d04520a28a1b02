"""Structured Streaming jobs that process the data added since their last run and then stop."""
