"""Job applications: ingestion, cleaning, the hiring rule and dashboard reports."""
