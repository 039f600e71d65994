"""PCA whitening of embeddings with MLlib's distributed block matrices.

The centered vectors form the rows of a tall block matrix A. The scatter matrix A'A is computed on the cluster
and eigendecomposed on the driver. A second multiplication whitens the rows, using the eigenvectors divided by
the square roots of their eigenvalues. No matrix larger than dimensions x dimensions is collected to the driver.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.mllib.linalg.distributed import BlockMatrix
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_repeat,
    coalesce,
    col,
    concat,
    covar_pop,
    expr,
    get,
    lit,
    monotonically_increasing_id,
    posexplode,
    shiftright,
    size,
    try_add,
    try_multiply,
    try_subtract,
    zip_with,
)

from inventmap.functions.names import quoted, unique_column_name
from inventmap.llm.block_matrices import (
    BLOCK_SCHEMA,
    block_matrix,
    block_values,
    dense_block,
    multiply_block_matrices,
)
from inventmap.llm.vectors import as_matrix, is_complete
from inventmap.operators.joins import force_shuffle_join
from inventmap.runtime import get_parallelism, materialize

# Maximum number of values per block, and of blocks multiplied per task.
BLOCK_VALUES, BLOCKS_PER_TASK = 1 << 19, 16

# Variances below this fraction of the largest are rounding error and are treated as zero.
_MIN_VARIANCE_RATIO = 1e-12

# Number of low bits in which monotonically_increasing_id stores a row's position within its partition.
_POSITION_BITS = 33


@dataclass(frozen=True)
class Whitening:
    """A PCA whitening model fitted on ``count`` distinct vectors with per-dimension ``sums``.

    The columns of ``directions`` are unit eigenvectors of the covariance matrix, in descending order of
    ``variances``. The largest-magnitude entry of each is positive. ``total_variance`` includes dropped components.
    """

    count: int
    sums: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each retained component."""
        return self.variances / self.total_variance

    def deviation(self, column: str = "embedding") -> Column:
        """Return the exact squared distance of an integer vector from the mean, scaled by ``count`` squared.

        The result is null on 64-bit overflow.
        """

        def scaled_offset(value: Column, total: Column) -> Column:
            return try_subtract(
                try_multiply(coalesce(value, lit(0)).cast("long"), lit(self.count)),
                total,
            )

        offsets = zip_with(
            quoted(column), lit(self.sums).try_cast("array<bigint>"), scaled_offset
        )
        return aggregate(
            offsets,
            lit(0).cast("long"),
            lambda acc, x: try_add(acc, try_multiply(x, x)),
        )

    def transform(
        self,
        df: DataFrame,
        column: str = "embedding",
        output: str = "whitened",
        block_values: int = BLOCK_VALUES,
    ) -> DataFrame:
        """Add the whitened vector as the ``output`` column, dropping rows without a complete vector.

        Duplicate rows are preserved, and empty input returns no rows. Vectors are zero-padded or truncated to
        the fitted dimensions. An existing ``output`` column is replaced.
        """
        valid_df, (dimensions, components) = (
            df.filter(is_complete(col(quoted(column)))),
            self.directions.shape,
        )
        blocked = (
            _BlockedRows.of(valid_df, column, block_values, dimensions)
            if components
            else None
        )
        if not (blocked and blocked.count):
            return valid_df.withColumn(output, array().cast("array<double>"))

        # MLlib parallelizes multiplication mainly along the inner dimension, which is a single block here.
        # Spread the blocks round-robin over several block columns and replicate the whitening matrix for each.
        weights = self.directions / np.sqrt(self.variances)
        num_splits = blocked.tasks

        def replicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return (
                dense_block(split_id, 0, weights)
                for batch in batches
                for split_id in batch["id"].to_pylist()
            )

        replicated = block_matrix(
            df.sparkSession.range(num_splits).mapInArrow(replicate, BLOCK_SCHEMA),
            (num_splits, 1),
            weights.shape,
        )
        whitened = multiply_block_matrices(
            blocked.centred(self.sums / self.count, num_splits),
            replicated,
            int(np.ceil(np.sqrt(num_splits))),
        )
        return blocked.with_rows_of(whitened, output)


def fit_whitening(
    df: DataFrame,
    column: str = "embedding",
    components: int | None = None,
    block_values: int = BLOCK_VALUES,
) -> Whitening:
    """Fit the top ``components`` principal components (all by default) on the distinct vectors of a column.

    Vectors are deduplicated so that duplicates cannot bias the fit. Null vectors and those with a null or
    non-finite value are skipped, and shorter vectors are zero-padded. Uses the population covariance (divisor n).
    Zero-variance components cannot be whitened and are dropped, so fewer than two distinct vectors yield no
    components. The basis is arbitrary among components with equal variance.
    """
    vector = col(quoted(column))
    valid_df = df.filter(is_complete(vector)).select(vector.alias("vector"))
    dimensions = valid_df.agg(F.max(size("vector"))).first()[0] or 0
    padded = concat("vector", array_repeat(lit(0), dimensions - size("vector")))
    blocked = _BlockedRows.of(
        valid_df.select(padded.alias("vector")).distinct(),
        "vector",
        block_values,
        dimensions,
    )
    if not dimensions:
        return Whitening(blocked.count, np.zeros(0), np.zeros((0, 0)), np.zeros(0), 0.0)

    entries = blocked.rows.select(posexplode(col("vector").cast("array<double>")))
    sums = np.array(
        [total for _, total in sorted(entries.groupBy("pos").sum("col").collect())]
    )
    centered = blocked.centred(sums / blocked.count)
    covariance = (
        multiply_block_matrices(centered.transpose(), centered, blocked.tasks)
        .toLocalMatrix()
        .toArray()
        / blocked.count
    )

    variances, directions = (
        ascending[..., ::-1][..., :components]
        for ascending in np.linalg.eigh(covariance)
    )
    has_variance = variances > _MIN_VARIANCE_RATIO * variances.max(initial=0)
    directions = directions * np.sign(
        np.take_along_axis(directions, np.abs(directions).argmax(0, keepdims=True), 0)
    )
    return Whitening(
        blocked.count,
        sums,
        directions[:, has_variance],
        variances[has_variance],
        covariance.trace(),
    )


def identity_error(df: DataFrame, components: int, column: str = "whitened") -> float:
    """Return the maximum absolute entry of (covariance - identity) for the leading components, or 0 if none."""
    vector = col(quoted(column))
    pairs = combinations_with_replacement(range(components), 2)
    errors = [F.abs(covar_pop(vector[i], vector[j]) - float(i == j)) for i, j in pairs]
    return df.agg(array_max(array(lit(0.0), *errors))).first()[0]


@dataclass(frozen=True)
class _BlockedRows:
    """Materialized ``rows``, each with a row ``index`` into a matrix of ``blocks`` equally shaped blocks.

    The rows of each partition fill consecutive blocks, so indexing requires no sort. The last block of each
    partition is padded with zero rows, which do not affect the scatter matrix.
    """

    rows: DataFrame
    column: str
    index: str
    count: int
    blocks: int
    block_shape: tuple[int, int]

    @classmethod
    def of(
        cls, df: DataFrame, column: str, block_values: int, dimensions: int
    ) -> "_BlockedRows":
        index = unique_column_name(df, "matrix_row")
        materialized = materialize(df.withColumn(index, monotonically_increasing_id()))
        partition_id = shiftright(index, _POSITION_BITS)
        position = col(index) % (1 << _POSITION_BITS)
        # This collects only one count per partition.
        counts = dict(materialized.groupBy(partition_id).count().collect())
        sizes = np.array(
            [
                counts.get(partition, 0)
                for partition in range(max(counts, default=0) + 1)
            ]
        )
        height = max(min(block_values // max(dimensions, 1), int(sizes.max())), 1)
        block_offsets = np.append(0, np.cumsum(-(-sizes // height)))
        row_offset = get(lit(block_offsets * height), partition_id.cast("int"))
        indexed = materialized.withColumn(index, row_offset + position)
        return cls(
            indexed,
            column,
            index,
            int(sizes.sum()),
            int(block_offsets[-1]),
            (height, dimensions),
        )

    @property
    def tasks(self) -> int:
        return max(
            -(-self.blocks // BLOCKS_PER_TASK),
            min(get_parallelism(self.rows), self.blocks),
        )

    def centred(self, mean: np.ndarray, num_splits: int = 1) -> BlockMatrix:
        """Return the mean-centered vectors as a block matrix, with block i in block column ``i % num_splits``."""
        height, width = self.block_shape

        def build_block(key: tuple, group: pa.Table) -> pa.Table:
            block_id = key[0].as_py()
            matrix = np.zeros((height, width))
            matrix[group["index"].to_numpy() % height] = (
                as_matrix(group["vector"], width) - mean
            )
            return pa.table(dense_block(block_id, block_id % num_splits, matrix))

        vectors = self.rows.select(self.index, quoted(self.column)).toDF(
            "index", "vector"
        )
        by_block = vectors.withColumn("block", expr(f"index DIV {height}")).repartition(
            self.tasks, "block"
        )
        blocks = by_block.groupBy("block").applyInArrow(build_block, BLOCK_SCHEMA)
        return block_matrix(blocks, (self.blocks, num_splits), self.block_shape)

    def with_rows_of(self, matrix: BlockMatrix, output: str) -> DataFrame:
        """Join each row to its row in ``matrix``, which must have one block column, and drop the index."""
        height = matrix.rowsPerBlock
        width = matrix.colsPerBlock
        row = f"transform(sequence(0, {width - 1}), j -> `values`[j * {height} + i])"
        entries = f"inline(transform(sequence(0, {height - 1}), i -> struct(bigint(block) * {height} + i, {row})))"
        matrix_rows = block_values(matrix).selectExpr(entries).toDF(self.index, output)
        return (
            force_shuffle_join(self.rows.drop(output))
            .join(matrix_rows, self.index)
            .drop(self.index)
        )
