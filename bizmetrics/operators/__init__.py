"""Lazy DataFrame-to-DataFrame operators for business metrics."""
