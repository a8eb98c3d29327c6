"""Data quality audits that profile an incoming batch and preview how the jobs will process it."""
