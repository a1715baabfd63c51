"""Named jobs of the migration, each a function of (spark, tables_dir) that
returns its result DataFrame. ``tables_dir`` holds the landing lines, the
masters, the configuration and the target tables as ``<name>.parquet``."""
