"""Batch ETL jobs: the mart build, loads, merges and exports."""
