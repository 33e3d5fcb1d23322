"""Data I/O: explicit schemas, CSV tables, score files and versioned outputs."""
