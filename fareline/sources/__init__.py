"""Reading trip data: stored tables, CSV files on storage and CSV files held as lines."""
