"""Readers and writers for Parquet inputs, CSV deliveries and exports, persisted tables and temporary storage."""
