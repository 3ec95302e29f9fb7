"""Prices and margins."""
