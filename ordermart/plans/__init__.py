"""Multi-step plans: the warehouse, its loads, ingest runs and the gated daily job."""
