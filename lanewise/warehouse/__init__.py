"""The star schema and the jobs that load, repair and copy it."""
