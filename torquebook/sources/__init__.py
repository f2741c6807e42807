"""Sources: typed readers of the stored tables and the export-line loader."""
