"""Query plans over stored tables: each function takes (spark, base_dir) and returns a DataFrame.

``base_dir`` is the folder holding ``disruption_log.parquet``, ``feed_responses.parquet``
and ``log_records.parquet``.
"""
