"""Reports on activity, tags and owners."""
