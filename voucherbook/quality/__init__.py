"""Data quality: checks for constraints that Parquet cannot enforce, and business-rule audits."""
