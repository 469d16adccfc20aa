"""Column expressions backed by Python UDFs that process one Arrow batch at a time."""

from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from escheat.llm.texts import as_valid_text


def map_values(
    column: Column, func_factory: Callable[[], Callable[[Any], Any]], result_type: str
) -> Column:
    """Apply a function to each value in Arrow batches. ``func_factory`` runs once per task, so setup can be expensive."""
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    @F.arrow_udf(spark_type)
    def map_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        func = func_factory()
        for batch in batches:
            yield pa.array([func(value.as_py()) for value in batch], arrow_type)

    return map_batches(column)


def replace_spans(text: Column, spans: Column, replacement: str) -> Column:
    """Merge overlapping spans (``start`` and ``end``, in code points) and substitute ``replacement`` for each.

    Texts without spans are returned unchanged and never leave the JVM.
    """

    def replace(row: dict | None) -> str | None:
        if row is None:
            return None
        segments, position = [], 0
        for start, end in sorted((span["start"], span["end"]) for span in row["spans"]):
            if start >= position:
                segments.append(row["text"][position:start])
            position = max(position, end)
        return replacement.join([*segments, row["text"][position:]])

    text_with_spans = F.when(
        F.size(spans) > 0,
        F.struct(as_valid_text(text).alias("text"), spans.alias("spans")),
    )
    return F.coalesce(map_values(text_with_spans, lambda: replace, "string"), text)
