"""Data sources and sinks: raw deliveries, staging areas and warehouses."""
