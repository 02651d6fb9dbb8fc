"""Whole jobs over a folder of tables, each ``f(spark, base_dir) -> DataFrame``."""
