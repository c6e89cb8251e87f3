"""Text corpus preparation for LLM training: filtering, deduplication, tokenization and file I/O.

Nothing else in the library imports this package. It additionally requires ``tokenizers``,
``sentencepiece`` and ``xxhash`` on the driver and all executors.
"""
