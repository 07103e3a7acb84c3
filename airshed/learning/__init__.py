"""Models fitted to the hourly history."""
