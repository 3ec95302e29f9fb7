"""Customer analytics: value, retention, returns and shared accounts."""
