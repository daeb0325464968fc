"""Reading the log and the tables, and writing results."""
