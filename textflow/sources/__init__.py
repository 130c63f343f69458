"""Reading and writing tables, message logs and files."""
