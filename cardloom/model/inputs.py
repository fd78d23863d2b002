"""Convert a wide table into feature vectors for MLlib's tree models."""

import math
from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import cached_property
from threading import Lock

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardloom.concurrency import map_concurrently
from cardloom.functions.names import column, quoted
from cardloom.model.packing import BinPacker
from cardloom.operators.encoding import Level, fit_levels
from cardloom.workspace import checkpoint, materialize_as_parquet

# Replaces missing values. It is far below any real value and always gets its own bin.
MISSING_SENTINEL = -1e300

# Maximum number of bins for a feature's non-missing values, and the number of rows sampled by key
# hash to compute the bin edges.
NUM_BINS = 32
EDGE_SAMPLE_ROWS = 10_000

# Values are quantized to this fraction of a feature's typical magnitude. Floating-point sums
# differ in their last bits between runs, and trees must not split on that noise.
_RESOLUTION = 2.0**-30
# Rounding offset far from any simple fraction or root, so that the noise cannot cross a boundary.
_OFF_CENTRE = 0.4342944819

# These only control how work is partitioned and do not affect results.
_MIN_ROWS_PER_TASK = 10_000
_MAX_CELLS_PER_TASK = 20_000_000
# A scan of more than 100 columns materializes every row before filtering.
_INPUTS_PER_SCAN = 96


@dataclass(frozen=True)
class InputLayout:
    """A model's ordered feature names and the categorical levels seen in training."""

    names: list[str]
    levels: dict[str, list[Level]]

    @classmethod
    def fit(
        cls, train: DataFrame, names: Sequence[str], categorical: Sequence[str] = ()
    ) -> "InputLayout":
        """Learn the levels of features that are declared `categorical` or have string type."""
        dtypes = dict(train.dtypes)
        encoded_cols = [
            name for name in names if name in categorical or dtypes[name] == "string"
        ]
        return cls(list(names), fit_levels(train, encoded_cols))

    def only(self, names: Sequence[str]) -> "InputLayout":
        """Return a layout with only the given features, preserving this layout's order."""
        selected = [name for name in self.names if name in names]
        return InputLayout(
            selected,
            {name: self.levels[name] for name in selected if name in self.levels},
        )

    def without(self, names: Sequence[str]) -> "InputLayout":
        """Return a layout that excludes the given features."""
        return self.only([name for name in self.names if name not in names])

    def require_in(self, table: DataFrame) -> None:
        """Raise ValueError if `table` is missing any feature column."""
        columns = set(table.columns)
        if missing := [name for name in self.names if name not in columns]:
            raise ValueError(
                f"the table lacks these model inputs: {', '.join(missing)}"
            )

    def code(self, name: str) -> Column:
        """Encode a categorical feature as its 1-based level index, or 0 if missing or unseen."""
        position = F.array_position(F.lit(self.levels[name]), column(name))
        return F.zeroifnull(position)

    def code_count(self, name: str) -> int:
        """Return the cardinality of a categorical feature, including the missing-value code."""
        return len(self.levels[name]) + 1

    def missing_count(self) -> Column:
        """Count the null or NaN features in each row."""
        null_checks = ", ".join(
            (
                f"{quoted(name)} IS NULL"
                if name in self.levels
                else f"{_numeric_input_sql(name)} IS NULL"
            )
            for name in self.names
        )
        return F.expr(f"bigint(size(array_remove(array({null_checks}), false)))")

    def values(self) -> Column:
        """Return each row's features as an array of doubles."""
        return F.array(
            *(
                (
                    self.code(name)
                    if name in self.levels
                    else F.expr(
                        f"coalesce({_numeric_input_sql(name)}, {MISSING_SENTINEL!r}D)"
                    )
                )
                for name in self.names
            )
        ).cast("array<double>")

    def vector(self, values: Column) -> Column:
        """Convert an array with one value per feature into a `features` vector."""
        return array_to_vector(values).alias("features", metadata=self._metadata())

    def _metadata(self) -> dict:
        """Build MLlib attribute metadata with the name and type of each vector slot."""
        attrs = {"numeric": [], "nominal": []}
        for index, name in enumerate(self.names):
            attr = {"idx": index, "name": name}
            if name in self.levels:
                attrs["nominal"].append({**attr, "num_vals": self.code_count(name)})
            else:
                attrs["numeric"].append(attr)
        nonempty_attrs = {
            attr_type: group for attr_type, group in attrs.items() if group
        }
        return {"ml_attr": {"attrs": nonempty_attrs, "num_attrs": len(self.names)}}


def build_feature_matrix(
    table: DataFrame, layout: InputLayout, keep: Sequence[Column | str]
) -> DataFrame:
    """Select the non-feature columns in `keep` and assemble a `features` vector."""
    layout.require_in(table)
    return table.select(*keep, layout.vector(layout.values()))


@dataclass(frozen=True)
class TrainingSet:
    """Labelled rows, binned once and materialized for repeated scans.

    `packed` holds the keys, `label`, the binned features (`bins`) and a key hash for sampling
    (`draw`). A value's bin index is the number of its feature's `edges` below it. Every boosting
    round scans `packed`, so the raw features, which are eight times larger, stay in the wide
    `table`. `kept` lists that table's key and label columns.
    """

    packed: DataFrame
    table: DataFrame
    kept: list[Column | str]
    layout: InputLayout
    edges: list[list[float]]
    row_count: int
    _unpacking: Lock = field(default_factory=Lock, repr=False, compare=False)

    @classmethod
    def of(
        cls,
        train: DataFrame,
        layout: InputLayout,
        key: str,
        label: str,
        keep: Sequence[str] = (),
        bins: int = NUM_BINS,
    ) -> "TrainingSet":
        """Build a training set from a materialized wide table in which every row has a label."""
        row_count = train.count()
        if not row_count:
            raise ValueError("there are no labelled rows to learn from")
        cores = train.sparkSession.sparkContext.defaultParallelism
        num_partitions = max(
            min(cores, math.ceil(row_count / _MIN_ROWS_PER_TASK)),
            math.ceil(row_count * len(layout.names) / _MAX_CELLS_PER_TASK),
        )
        if num_partitions > cores:
            # Round up to a multiple of the core count so the last wave of tasks uses every core.
            num_partitions = math.ceil(num_partitions / cores) * cores
        passthrough_cols = [key, *keep, column(label).alias("label")]
        labelled_df = train.select(*passthrough_cols, layout.values().alias("values"))
        hashed_df = labelled_df.withColumn("draw", F.xxhash64(key))
        sample = _sample_for_binning(
            train, layout.without(list(layout.levels)), key, row_count
        )
        edges = [
            (
                [code + 0.5 for code in range(len(layout.levels[name]))]
                if name in layout.levels
                else compute_bin_edges(sample[name], bins)
            )
            for name in layout.names
        ]
        binned_df = hashed_df.withColumn("bins", BinPacker(edges).pack("values")).drop(
            "values"
        )
        packed_df = materialize_as_parquet(
            binned_df.repartition(num_partitions, "draw"),
            "bins",
            "none",
            dictionary=False,
        )
        return cls(packed_df, train, passthrough_cols, layout, edges, row_count)

    @property
    def packing(self) -> BinPacker:
        """The packer for reading the `bins` column of `packed`."""
        return BinPacker(self.edges)

    @property
    def rows(self) -> DataFrame:
        """The rows with `bins` unpacked to an array, checkpointed on first access."""
        with self._unpacking:
            return self._stored_rows

    @cached_property
    def _stored_rows(self) -> DataFrame:
        return checkpoint(self.packed.withColumn("bins", self.packing.unpacked()))

    @cached_property
    def matrix(self) -> DataFrame:
        """The keys and labels, with the assembled `features` vector."""
        return build_feature_matrix(self.table, self.layout, self.kept)

    @cached_property
    def bin_vector(self) -> Column:
        """The unpacked `bins` array as a `features` vector."""
        return self.layout.vector(F.col("bins"))


def compute_bin_edges(sample: np.ndarray, bins: int) -> list[float]:
    """Compute edges for up to `bins` quantile bins, plus a separate bin for missing values."""
    valid = sample[(sample != MISSING_SENTINEL) & np.isfinite(sample)]
    if not valid.any():
        return [MISSING_SENTINEL / 2]
    scale = np.quantile(np.abs(valid[valid != 0]), 0.9, method="higher")
    step = _RESOLUTION * 2.0 ** math.floor(math.log2(scale) + _OFF_CENTRE)
    distinct, counts = np.unique(
        np.floor(valid / step + _OFF_CENTRE), return_counts=True
    )
    lower_indices = np.arange(len(distinct) - 1)
    if len(distinct) > bins:
        quantiles = np.searchsorted(
            np.cumsum(counts), np.arange(1, bins) * len(valid) / bins
        )
        lower_indices = np.unique(np.minimum(quantiles, lower_indices[-1]))
    midpoints = (distinct[lower_indices] + distinct[lower_indices + 1] + 1) // 2
    return [MISSING_SENTINEL / 2, *((midpoints - _OFF_CENTRE) * step).tolist()]


def _sample_for_binning(
    train: DataFrame, layout: InputLayout, key: str, row_count: int
) -> dict[str, np.ndarray]:
    """Collect each feature's values from the rows with the lowest key hashes."""
    key_hash = F.xxhash64(key)
    # Pre-filter so that each task does not send a full top-N to the task that applies the limit.
    filtered_df = train.filter(
        key_hash / 2.0**64 + 0.5 <= 2 * EDGE_SAMPLE_ROWS / row_count
    )
    sample_df = filtered_df.orderBy(key_hash).limit(EDGE_SAMPLE_ROWS)

    def collect_column_batch(start: int) -> dict[str, np.ndarray]:
        names = layout.names[start : start + _INPUTS_PER_SCAN]
        values = sample_df.select(
            layout.only(names).values().alias("values")
        ).toArrow()["values"]
        flat_values = values.combine_chunks().flatten().to_numpy()
        return {
            name: flat_values[slot :: len(names)] for slot, name in enumerate(names)
        }

    batches = map_concurrently(
        train.sparkSession,
        collect_column_batch,
        range(0, len(layout.names), _INPUTS_PER_SCAN),
    )
    return {name: values for batch in batches for name, values in batch.items()}


def _numeric_input_sql(name: str) -> str:
    """Return SQL that casts a numeric feature to double and replaces NaN with null."""
    return f"nanvl(double({quoted(name)}), NULL)"
