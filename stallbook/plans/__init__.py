"""The jobs that write the warehouse: load, nightly cycle, repair and export."""
