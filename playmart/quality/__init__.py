"""Data quality reports for raw records, staging tables and the star schema."""
