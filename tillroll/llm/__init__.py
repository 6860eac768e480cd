"""Text corpus preparation for LLM training: filtering, deduplication, mixing and export.

Each row is a separate document, even if its ID is null or duplicated, and null text is treated as
empty. Operators that add columns overwrite any with the same name and preserve all other columns.
"""
