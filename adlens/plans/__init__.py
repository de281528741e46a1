"""Named jobs over a data set folder, and their reference SQL for DuckDB."""
