"""Reading and writing tables, CSV files and logs."""
