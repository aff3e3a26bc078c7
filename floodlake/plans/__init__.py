"""End-to-end jobs composed from operators, each reading a data folder of tables."""
