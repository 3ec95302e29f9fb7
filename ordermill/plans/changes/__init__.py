"""Change data capture (CDC) jobs that update published tables and report on changes."""
