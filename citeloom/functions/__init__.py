"""Column expressions over text, vectors, prompts and model responses."""
