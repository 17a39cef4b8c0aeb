"""Scans, sinks and received files: Parquet, CSV, JDBC."""
