"""Vectors of whole numbers, on which sums and products are exact."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

#: Components beyond this would take sums of products out of the range of 64-bit integers.
LARGEST = 1 << 26


def whole_rows(vectors: pa.ListArray, scale: int, width: int, shorter: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """The places of the usable vectors of an Arrow column, and their components times ``scale``, rounded down.

    Not usable are nulls, vectors with another number of components than
    ``width`` (with ``shorter``, fewer are filled up with zeros), and those
    with a component that is null, not finite or, once multiplied, beyond
    LARGEST.
    """
    lengths = pc.list_value_length(vectors).fill_null(-1).to_numpy(zero_copy_only=False)
    fits = (lengths >= 0) & (lengths <= width) if shorter else lengths == width
    values = vectors.filter(pa.array(fits)).flatten().cast(pa.float64()).to_numpy(zero_copy_only=False) * scale
    places, lengths = np.flatnonzero(fits), lengths[fits]
    rows = np.zeros((len(places), width))
    starts = np.cumsum(lengths) - lengths
    rows[np.repeat(np.arange(len(places)), lengths), np.arange(len(values)) - np.repeat(starts, lengths)] = values
    usable = (np.abs(rows) <= LARGEST).all(axis=1)  # false for NaN, which stands for a null too
    return places[usable], np.floor(rows[usable]).astype(np.int64)


def whole_vectors(embeddings: DataFrame, scale: int, width: int) -> DataFrame:
    """The usable rows of ``embeddings`` (vec_id, embedding) as (vec_id, vector)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places, rows = whole_rows(batch.column(1), scale, width)
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(places)), pa.array(list(rows), pa.list_(pa.int64()))],
                                             names=["vec_id", "vector"])

    return embeddings.select("vec_id", "embedding").mapInArrow(run, "vec_id long, vector array<long>")
