"""Reading raw tables and CSV files, and storing written tables as versions."""
