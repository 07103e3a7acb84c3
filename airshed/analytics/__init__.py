"""Reports over the hourly history and the live readings."""
