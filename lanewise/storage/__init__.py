"""Parquet write utilities that let a job be interrupted and safely rerun at any point."""
