"""Readers and writers: source extracts, catalogs, crosswalk CSVs and sinks."""
