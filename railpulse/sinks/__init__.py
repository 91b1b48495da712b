"""Sinks: JSON documents for a search index, Avro datasets."""
