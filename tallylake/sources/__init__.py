"""Readers and writers for deliveries, the versioned lake, date-partitioned tables and raw logs."""
