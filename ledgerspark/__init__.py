"""ledgerspark: invoice document analytics as Spark DataFrame jobs.

Documents arrive as text; fields are extracted from recorded (or live) model
replies with one retry and a regex fallback; the records are cleaned,
deduplicated, converted to USD and reconciled; spend statistics are computed;
text is chunked into a vector index that answers questions with grounding
checks; and extraction and answering are scored against hand labels.
"""

__version__ = "0.1.0"
