"""Text corpus preparation for language model training: filtering, deduplication, redaction and tokenization.

Document operators read the ``doc_id`` and ``text`` columns and ignore all others, regardless of name. Unless
documented otherwise, null text is treated as empty, rows with a null ID are dropped, duplicate rows are processed
independently, and empty input produces empty output.
"""
