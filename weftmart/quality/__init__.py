"""Data quality checks, warehouse layer audits and ETL run monitoring."""
