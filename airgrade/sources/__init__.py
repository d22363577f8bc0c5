"""I/O for input tables, text exports, output tables and the shared scratch folder."""
