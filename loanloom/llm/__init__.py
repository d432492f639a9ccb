"""Text corpus preparation for language model training: archive, filter, deduplicate, tokenize.

Unless documented otherwise, each operator takes a DataFrame with a bigint ``doc_id`` and a string
``text`` and returns every input row, including duplicates, with result columns added. Other columns
pass through unchanged unless a result column of the same name overwrites them. Null text is treated
as an empty string, and empty input produces an empty DataFrame with the same output schema.
"""
