"""Document table conventions and column expressions shared by all operators."""

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

DOC_KEY_COLUMNS = ["doc", "text_hash"]
MAX_ID_SENTINEL = 2**63 - 1


def text_or_empty(column: str = "text") -> Column:
    """Cast the column to string, replacing null with an empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def document_id() -> Column:
    """Cast ``doc_id`` to a 64-bit integer."""
    return F.col("doc_id").cast("long").alias("doc_id")


def document_key() -> list[Column]:
    """Build the non-null ``DOC_KEY_COLUMNS`` used to join results back to their documents.

    Rows with the same id and text are the same document; rows that share only the id are not.
    Documents with a null id sort last.
    """
    return [
        F.coalesce(document_id(), F.lit(MAX_ID_SENTINEL)).alias("doc"),
        F.xxhash64(text_or_empty()).alias("text_hash"),
    ]


def row_struct() -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with temporary columns."""
    return F.struct("*").alias("row")
