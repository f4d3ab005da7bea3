"""End-to-end jobs over a dataset folder, each taking (spark, data_dir)."""
