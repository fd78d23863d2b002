"""Pack a row's bin indices into one binary value that Spark reads and passes to NumPy in bulk."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from cardloom.model.trees import Node


@dataclass(frozen=True)
class BinPacker:
    """Packs and unpacks `bins` for the given `edges`, using the smallest dtype that fits."""

    edges: list[list[float]]

    @property
    def kind(self) -> np.dtype:
        """The dtype of a bin index, big-endian so that bytewise comparison matches numeric order."""
        return np.min_scalar_type(max(map(len, self.edges))).newbyteorder(">")

    def pack(self, values_col: str) -> Column:
        """Bin an array column of feature values and pack the indices into a binary column."""
        edges, dtype = self.edges, self.kind

        def pack_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                features = batch.flatten().to_numpy().reshape(-1, len(edges))
                bins = np.array(list(map(np.searchsorted, edges, features.T)), dtype).T
                row_type = pa.binary(len(edges) * dtype.itemsize)
                data = bins.tobytes()
                packed = pa.Array.from_buffers(
                    row_type, len(batch), [None, pa.py_buffer(data)]
                )
                yield packed.cast(pa.binary())

        return F.arrow_udf(pack_batches, "binary")(values_col)

    def unpacked(self) -> Column:
        """Unpack the `bins` column into an array of bin indices."""
        num_features, dtype = len(self.edges), self.kind

        def unpack_batch(batch: pa.Array) -> pa.Array:
            bins = np.frombuffer(b"".join(batch.to_pylist()), dtype).astype(np.int32)
            return pa.ListArray.from_arrays(
                np.arange(len(batch) + 1) * num_features, bins
            )

        element_type = "smallint" if max(map(len, self.edges)) < 2**15 else "int"
        return F.arrow_udf(unpack_batch, "array<int>")("bins").cast(
            f"array<{element_type}>"
        )

    def cell(self, slot: int) -> str:
        """Return SQL that extracts the bytes of one feature's bin index."""
        size = self.kind.itemsize
        return f"substr(bins, {slot * size + 1}, {size})"

    def goes_left(self, node: Node) -> str:
        """Return a SQL predicate on packed `bins` that matches rows going to the left child."""
        hex_digits = 2 * self.kind.itemsize
        literals = ", ".join(
            f"X'{n:0{hex_digits}x}'" for n in node.codes or [int(node.threshold)]
        )
        return f"{self.cell(node.slot)} {'IN' if node.codes else '<='} ({literals})"
