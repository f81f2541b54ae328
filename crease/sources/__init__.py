"""Sources: parallel readers for SQLite database files, JSON documents and CSV exports."""
