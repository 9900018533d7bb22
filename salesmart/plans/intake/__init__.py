"""Jobs that ingest workbooks, CSV extracts and incremental batches of order rows."""
