"""PII detection and redaction, using strict patterns plus looser candidates classified by boosted trees."""
