"""Reading and writing: input tables, CSV files, partitioned history, catalog."""
