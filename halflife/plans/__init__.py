"""End-to-end jobs. Each takes a session and the folder holding the tables
(``<folder>/<name>.parquet``) and returns its result as a DataFrame."""
