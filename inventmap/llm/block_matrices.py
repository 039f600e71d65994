"""Conversions between DataFrames and MLlib block matrices.

PySpark's wrapper passes blocks as RDDs of pickled numbers and does not expose the option to split a
multiplication along its inner dimension. These functions call the JVM class directly to avoid both limitations.
"""

import numpy as np
import pyarrow as pa
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import MatrixUDT
from pyspark.mllib.linalg.distributed import BlockMatrix
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, unwrap_udt
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from inventmap.llm.vectors import as_vectors

# A block's row and column index in the block grid, and its submatrix.
BLOCK_SCHEMA = (
    StructType()
    .add("place", StructType().add("row", "long").add("column", "long"))
    .add("matrix", MatrixUDT())
)

_DENSE_MATRIX_TYPE = 1


def dense_block(row: int, column: int, matrix: np.ndarray) -> pa.RecordBatch:
    """Encode a dense block as a single-row record batch with :data:`BLOCK_SCHEMA`."""
    schema, (num_rows, num_cols) = to_arrow_schema(BLOCK_SCHEMA), matrix.shape
    index_type = schema.field("place").type
    fields = list(schema.field("matrix").type)
    data = {
        "type": [_DENSE_MATRIX_TYPE],
        "numRows": [num_rows],
        "numCols": [num_cols],
        "isTransposed": [True],
    }
    data["values"] = as_vectors(matrix.reshape(1, -1))
    struct = pa.StructArray.from_arrays(
        [pa.array(data.get(f.name, [None]), f.type) for f in fields], fields=fields
    )
    return pa.record_batch([pa.array([(row, column)], index_type), struct], schema)


def block_matrix(
    blocks: DataFrame, grid_shape: tuple[int, int], block_shape: tuple[int, int]
) -> BlockMatrix:
    """Build a matrix from a grid of equally sized blocks with :data:`BLOCK_SCHEMA`. Missing blocks are zero."""
    shape = (count * size for count, size in zip(grid_shape, block_shape))
    return BlockMatrix(
        callMLlibFunc("createBlockMatrix", blocks, *block_shape, *shape), *block_shape
    )


def multiply_block_matrices(
    left: BlockMatrix, right: BlockMatrix, num_splits: int
) -> BlockMatrix:
    """Compute ``left.multiply(right)``, splitting the sum for each output block across ``num_splits`` tasks."""
    java_product = left._java_matrix_wrapper.call(
        "multiply", right._java_matrix_wrapper._java_model, num_splits
    )
    return BlockMatrix(java_product, left.rowsPerBlock, right.colsPerBlock)


def block_values(matrix: BlockMatrix) -> DataFrame:
    """Return each dense block's row index as ``block``, and its ``values`` in column-major order."""
    blocks = callMLlibFunc(
        "getMatrixBlocks", matrix._java_matrix_wrapper._java_model
    ).toDF("place", "matrix")
    return blocks.select(
        col("place._1").alias("block"), unwrap_udt("matrix")["values"].alias("values")
    )
