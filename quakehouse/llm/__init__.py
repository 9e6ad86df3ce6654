"""Operators that prepare a text corpus for language model training. The rest of the library does not import them.

Documents are rows with a ``doc_id`` and a ``text``. Unless an operator documents otherwise:

- Null text is treated as empty, invalid UTF-8 bytes are treated as U+FFFD, and text is never truncated.
- Each input row produces one output row, so duplicate rows yield duplicate results and empty input yields empty output.
- A row with a null or duplicate ``doc_id`` is evaluated on its own text.
- Other columns are never read, regardless of name. Functions that return documents pass them through unchanged.
- Results do not depend on row order or partitioning.
"""

from quakehouse.session import register_pickle_by_value

register_pickle_by_value(__name__)
