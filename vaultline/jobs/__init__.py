"""One function per report or load, each taking (spark, tables_dir)."""
