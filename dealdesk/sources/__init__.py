"""Data sources and sinks: declared schemas, CSV exports, lookup tables and job output tables."""
