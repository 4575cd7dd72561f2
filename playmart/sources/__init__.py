"""Readers for landing zone JSON files, their archives and Parquet datasets."""
