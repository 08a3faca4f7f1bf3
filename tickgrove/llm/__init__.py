"""Text corpus preparation for language model training: archiving, filtering, deduplication, scoring and packing.

Unless documented otherwise, each operator reads only the columns it names, treats null text as empty, propagates null
ids, and processes duplicate rows as separate rows with identical results.
"""
