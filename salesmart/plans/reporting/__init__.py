"""Management reporting: the answer sheet, dashboard pages and the job that publishes them."""
