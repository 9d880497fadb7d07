"""Turning a documents table into text records, one per line."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Line terminators: CR LF, a lone CR, or LF.
LINE_BREAK = r"\r\n|\r|\n"


def document_lines(documents: DataFrame, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """One row per line: ``doc_id, line_no, value``.

    Lines end at LF, CR LF or a lone CR and the terminator is dropped.  A
    terminator at the very end adds no empty line and an empty text has no
    lines, so the last piece of the split is dropped exactly when it is
    empty.  Work is per row (split and generate), so it scales with the
    table and never moves a whole document anywhere.
    """
    split = (documents.where(F.col(text_col).isNotNull())
             .select(F.col(id_col).alias("doc_id"),
                     F.split(F.col(text_col), LINE_BREAK, -1).alias("_pieces")))
    pieces = F.col("_pieces")
    n = F.size(pieces)
    keep = F.when(F.element_at(pieces, -1) == "", n - 1).otherwise(n)
    return (split.select("doc_id", F.posexplode(F.slice(pieces, 1, keep)).alias("line_no", "value"))
            .select("doc_id", F.col("line_no").cast("int"), "value"))


def split_lines_lf(documents: DataFrame, text_col: str = "text") -> DataFrame:
    """Every LF-separated piece of each text, empty ones and CRs included.

    A text with k LF characters gives k+1 lines.  Null texts give nothing.
    """
    return (documents.where(F.col(text_col).isNotNull())
            .select(F.explode(F.split(F.col(text_col), "\n", -1)).alias("value")))
