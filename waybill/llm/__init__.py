"""Text preprocessing for language model training: filter, deduplicate, tokenize, pack and archive.

Operators take and return DataFrames. Documents have an integer ``doc_id`` and a ``text`` column;
pages have ``page_id``, ``url`` and ``html``. Unless an operator documents otherwise:

- null text is treated as empty, and invalid UTF-8 bytes are treated as U+FFFD;
- texts are never truncated, regardless of length;
- each input row produces one output row, including duplicates, and empty input gives empty output;
- other columns pass through, except that an output column replaces one of the same name.
"""
