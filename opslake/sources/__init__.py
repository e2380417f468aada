"""Data sources and sinks: Parquet lakes, JSON exports, databases and the catalog."""
