"""Readers that turn tables, delivered files, API responses and log lines into DataFrames."""
