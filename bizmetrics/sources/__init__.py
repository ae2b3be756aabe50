"""Readers for the business tables and for raw landed CSV lines."""
