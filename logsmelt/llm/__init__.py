"""Prepare text for training language models: filter, deduplicate, decontaminate, mix, format, shard and encode it.

Document operators take a DataFrame with `doc_id` (long), `text` and any extra columns. When an operator passes extra
columns through, its output columns overwrite those with the same name and the rest are left unchanged. Nothing else
in logsmelt depends on this package. See README.md in this directory for a guide.
"""
