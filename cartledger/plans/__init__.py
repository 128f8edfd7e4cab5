"""Multi-stage pipelines that write their results to tables."""
