"""The sales data model: file layouts, type casting and published tables."""
