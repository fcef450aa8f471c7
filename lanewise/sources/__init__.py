"""Readers and writers for Parquet tables, CSV deliveries, JSON files, topics and databases."""
