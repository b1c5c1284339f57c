"""Queries and reports over the gateway's logs."""
