"""Data quality checks on raw files, staged rows and the warehouse that explain what a load keeps and drops."""
