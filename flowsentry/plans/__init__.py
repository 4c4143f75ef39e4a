"""End-to-end jobs over a data folder; each query is a function of (spark, data_dir)."""
