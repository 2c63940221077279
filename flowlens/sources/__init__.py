"""Reading and writing tables, CSV captures, result tables and message topics."""
