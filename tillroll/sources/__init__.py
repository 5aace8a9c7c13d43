"""Sources: stored tables, the warehouse, the landing folder and the CSV and JSON feed readers."""
