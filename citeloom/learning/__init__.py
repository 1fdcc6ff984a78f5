"""Models trained on full tables, in passes that each return one small matrix."""
