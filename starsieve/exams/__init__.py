"""School exam results: ingestion, cleaning, imputation, the star schema and reports."""
