"""I/O for CSV files, delivered files, table directories, snapshots and scratch space."""
