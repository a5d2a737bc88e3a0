"""Reading the catalogue tables and writing the document targets."""
