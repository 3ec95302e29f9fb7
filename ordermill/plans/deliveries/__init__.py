"""Validation and ingestion of CSV files delivered by branch shops."""
