"""Byte-level text helpers shared by the corpus operators.

Texts reach Python as UTF-8 bytes. ``bytes.split()`` cuts at the six ASCII white-space bytes
(0x09-0x0D, 0x20) and ``bytes.lower()`` touches A-Z only, which is the word rule used throughout.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

PUNCTUATION = bytes(c for c in range(33, 127) if not chr(c).isalnum())
PLAIN = bytes.maketrans(PUNCTUATION, b" " * len(PUNCTUATION))


def plain_words(text: bytes) -> list[bytes]:
    """Lower-cased words without ASCII punctuation."""
    return text.lower().translate(PLAIN).split()


def with_fields(df: DataFrame, keep: list[str], ddl: str) -> StructType:
    """Schema of the ``keep`` columns followed by those of ``ddl``, all nullable."""
    fields = df.select(*keep).schema.fields + StructType.fromDDL(ddl).fields
    return StructType([StructField(f.name, f.dataType) for f in fields])


def map_texts(docs: DataFrame, text: str, keep: list[str], function: Callable[[Iterable[bytes]], Iterable[tuple]],
              out: str, rows: int = 1000) -> DataFrame:
    """``keep`` columns of ``docs`` plus the ``out`` columns that ``function`` makes of each text.

    ``function`` gets an iterable of texts as bytes (null texts are empty) and yields one tuple per
    text; it sees ``rows`` texts at a time. Rows stay where they are: there is no shuffle.
    """
    schema = with_fields(docs, keep, out)
    types = to_arrow_schema(schema).types[len(keep):]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, rows):
                batch = whole.slice(start, rows)
                texts = (t.as_buffer().to_pybytes() if t.is_valid else b"" for t in batch.column(batch.num_columns - 1))
                made = list(function(texts))
                columns = list(zip(*made)) if made else [[] for _ in types]
                columns = [pa.array(c, type=t) for c, t in zip(columns, types)]
                yield pa.RecordBatch.from_arrays(list(batch.columns[:-1]) + columns, names=schema.names)

    return docs.select(*keep, F.col(text).cast("binary").alias("_text")).mapInArrow(run, schema)
