"""Reading and writing card tables: raw tables, snapshots, CSV, progress log."""
