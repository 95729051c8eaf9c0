"""Database setup and bulk loading of text rows."""
