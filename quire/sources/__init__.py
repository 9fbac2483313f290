"""Readers: Parquet table folders, corpus text layouts, JDBC tables, saved models."""
