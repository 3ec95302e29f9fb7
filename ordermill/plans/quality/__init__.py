"""Data quality: key violations and audits of what the cleaning steps add, drop or impute."""
