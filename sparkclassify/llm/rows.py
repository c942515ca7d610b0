"""Row ids for document tables in which some ids are missing or stand in several rows.

Operators that find a document again by its id would mix up such rows. They work on
row ids instead: the document's own id wherever it names one row, else a number written
with the row.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkclassify.sources.scratch import materialize

ROW_ID = "_sparkclassify_row_id"
LOWEST = 1 - (1 << 63)  # numbered rows start here, below the ids in use and above NO_ID of exact_dedup


@dataclass(frozen=True)
class DocumentRows:
    """``documents`` with the further column ``ROW_ID``, and the ids of rows that got a number."""

    documents: DataFrame
    numbered: DataFrame | None

    def restore(self, result: DataFrame, id_col: str) -> DataFrame:
        """``result`` with the documents' own ids in place of the row ids in ``id_col``."""
        if self.numbered is None:
            return result
        own = F.when(F.col(ROW_ID).isNull(), F.col(id_col)).otherwise(F.col("_own_id")).alias(id_col)
        joined = result.join(self.numbered, result[id_col] == self.numbered[ROW_ID], "left")
        return joined.select(*[own if name == id_col else name for name in result.columns])


def document_rows(documents: DataFrame, id_col: str = "doc_id") -> DocumentRows:
    """Tells all rows apart. Only ids are read and grouped unless some are missing or repeated;
    just the rows of those are then written with their numbers."""
    unclear = materialize(documents.groupBy(F.col(id_col).alias("_own_id")).agg(F.count("*").alias("n"))
                          .where("_own_id is null or n > 1").select("_own_id"), label="unclear-ids")
    if unclear.isEmpty():
        return DocumentRows(documents.withColumn(ROW_ID, F.col(id_col)), None)
    same = documents[id_col].eqNullSafe(unclear["_own_id"])
    numbered = materialize(documents.join(unclear, same, "left_semi")
                           .withColumn(ROW_ID, F.monotonically_increasing_id() + F.lit(LOWEST)), label="numbered-rows")
    others = documents.join(unclear, same, "left_anti").withColumn(ROW_ID, F.col(id_col))
    return DocumentRows(others.unionByName(numbered), numbered.select(ROW_ID, F.col(id_col).alias("_own_id")))
