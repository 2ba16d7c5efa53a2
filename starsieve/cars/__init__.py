"""Used-car listings: cleaning, new-car prices, the snowflake schema and reports."""
