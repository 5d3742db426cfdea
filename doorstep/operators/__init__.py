"""DataFrame-to-DataFrame operators: versioning, normalisation, checks, marts and reports."""
