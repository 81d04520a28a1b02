"""ETL for trending-video lists, from raw per-country files to a star-schema warehouse and reports."""
