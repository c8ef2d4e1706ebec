"""I/O for source tables, published results and intermediate data in shared storage."""
