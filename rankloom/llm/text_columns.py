"""Add columns that are computed from the whole text of every row."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

from rankloom.llm.text_units import SLICE_BYTES, sliced


def with_text_columns(
    documents: DataFrame,
    text: str,
    compute: Callable[..., list[pa.Array]],
    fields: StructType,
    keep_text: bool = True,
    others: tuple[str, ...] = (),
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """``documents`` with ``fields``, which ``compute`` makes from Arrow arrays of texts.

    Texts are handed over in slices of about ``slice_bytes``, together with the columns ``others``
    if ``compute`` needs them.  The columns pass through a map task
    under neutral names, so they may be called anything but what ``fields`` are called.
    """
    names = documents.columns
    if clash := set(names) & set(fields.names):
        raise ValueError(f"the table already has the columns {sorted(clash)}")
    at = names.index(text)
    plain = documents.toDF(*[f"c{i}" for i in range(len(names))])
    read = [at, *map(names.index, others)]
    kept = [i for i in range(len(names)) if keep_text or i != at]
    found = [StructField(f"f{i}", f.dataType) for i, f in enumerate(fields.fields)]
    schema = StructType([*[plain.schema.fields[i] for i in kept], *found])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, f"c{at}", slice_bytes):
            columns = [*[batch.column(i) for i in kept], *compute(*[batch.column(i) for i in read])]
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return plain.mapInArrow(add, schema).toDF(*[names[i] for i in kept], *fields.names)
