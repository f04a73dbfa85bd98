"""Operators that prepare a text corpus for training language models.

They read ``doc_id`` and ``text`` from documents, and ``page_id``, ``url`` and ``html`` from pages.
Unless an operator documents otherwise:

- null text is treated as empty, and an empty table produces an empty result;
- ids are only passed through, so they may be null or duplicated, and each duplicate row is counted
  and gets its own result;
- extra columns are ignored by reports and passed through unchanged by filters, regardless of name;
- texts are processed in full, regardless of length.
"""
