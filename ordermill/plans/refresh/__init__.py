"""The full refresh and its steps: raw, typed and published tables, and their export."""
