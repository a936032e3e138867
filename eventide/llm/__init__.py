"""Operators that prepare text for training language models: duplicate
removal, tokenising, language detection, contamination checks, quality rules,
sharding, page text extraction and URL filtering. Nothing else in the library
depends on this subpackage."""
