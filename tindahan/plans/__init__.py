"""Runnable jobs: each reads the shop tables from a folder of Parquet files,
runs one or more operators and returns a DataFrame (writing datasets where
the job publishes them)."""
