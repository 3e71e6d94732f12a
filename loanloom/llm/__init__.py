"""Text corpus preprocessing for language-model training.

Each operator takes a DataFrame of documents (``doc_id``, ``text``) or web pages (``page_id``,
``url``, ``html``), reads only its documented columns, and treats null text as an empty string.
The rest of the library does not depend on this package.
"""
