"""Audits for each pipeline stage: data freshness, data loss and overbilling."""
