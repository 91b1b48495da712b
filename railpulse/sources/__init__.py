"""Sources: stored tables, feed pages, log records, the live feed API and Avro."""
