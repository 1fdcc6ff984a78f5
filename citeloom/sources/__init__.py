"""File and dataset readers, and persistence of tables and models in shared storage."""
