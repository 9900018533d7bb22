"""Jobs that derive recommendations from the sales report."""
