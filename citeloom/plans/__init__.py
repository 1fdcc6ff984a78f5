"""Multi-stage pipelines that persist their progress in tables."""
