"""Named jobs over a folder of raw tables; each takes (spark, tables_dir)."""
