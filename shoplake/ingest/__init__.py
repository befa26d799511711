"""Ingestion of files from URLs into the raw zone, and audits of the ingested files."""
