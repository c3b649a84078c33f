"""Reports on users, films and genres. Each function returns the data for one chart."""
