"""Data quality: blocking checks, and non-blocking audits and profiles."""
