"""Text corpus preprocessing for language model training: scoring, filtering, deduplication and tokenization.

All operators follow the same conventions.

- They take a DataFrame of documents and the names of their input columns as arguments.
- Those that add columns preserve all rows and other columns. An input column with an output's name is overwritten.
- Null text is treated as an empty string, and empty input produces an empty result with the usual schema.
- A document is identified by its id and text. Documents are ordered by id (nulls last), then by a hash of
  the text. Rows with the same id and text count as one document and get the same result.
- Texts are processed whole, so task memory scales with the longest text rather than the corpus size.
"""
