"""Data quality checks return a small DataFrame with a `passed` flag for `require_passed`."""
