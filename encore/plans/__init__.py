"""Named jobs: each a (spark, tables_dir) function over the source tables."""
