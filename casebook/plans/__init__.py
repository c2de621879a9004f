"""Jobs that read the raw extracts, build reports and store them by month."""
