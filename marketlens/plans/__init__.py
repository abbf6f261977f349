"""Composite plans: page reports, the model run and the batch analysis job."""
