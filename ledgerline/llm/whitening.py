"""Whitening of embeddings on distributed block matrices.

Centred rows become blocks of an MLlib ``BlockMatrix``. Its transpose times
itself is the scatter matrix, small enough to be decomposed on the driver,
and a second multiplication projects all rows on the scaled eigenvectors.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import DenseMatrix
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.staging import staged

ROWS_PER_BLOCK = 1024
# Blocks that one task multiplies; all of a split's blocks are compared with each other.
BLOCKS_PER_SPLIT = 8


def finite_vectors(rows: DataFrame, vector_col: str) -> DataFrame:
    """Rows with a non-empty vector of finite entries, of the length most vectors have.

    Null, empty and damaged vectors are dropped. If vectors of several
    lengths remain, only the most frequent length is kept (the greater one
    if tied), since a covariance needs one.
    """
    vector = F.col(vector_col)
    good = F.forall(vector, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    rows = rows.filter(vector.isNotNull() & (F.size(vector) > 0) & good)
    sizes = rows.groupBy(F.size(vector).alias("size")).count()
    first = sizes.orderBy(F.desc("count"), F.desc("size")).first()
    return rows.filter(F.size(vector) == (first["size"] if first else 0))


def _literals(values) -> Column:
    return F.array(*[F.lit(v) for v in values])


def _numbered(rows: DataFrame) -> DataFrame:
    """The staged rows with a gapless ``index``: the rows of earlier tasks, then those before in the task."""
    rows = staged(rows.withColumn("index", F.monotonically_increasing_id()), "vectors")
    task = F.shiftright("index", 33)
    # One row for each task that wrote the table.
    counts = rows.groupBy(task.alias("task")).agg(F.count("*").alias("n"))
    earlier = Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start"))
    in_task = F.col("index").bitwiseAND(F.lit((1 << 33) - 1))
    return (
        rows.withColumn("task", task)
        .join(starts, "task")
        .withColumn("index", F.col("start") + in_task)
        .drop("task", "start")
    )


def _scatter(matrix: BlockMatrix) -> np.ndarray:
    """``matrix`` transposed times itself, summed in parallel over splits of its rows.

    Without splits Spark gathers all blocks in the one task of the result.
    """
    splits = -(-matrix.numRowBlocks // BLOCKS_PER_SPLIT)
    width = matrix.numCols()
    product = matrix.transpose()._java_matrix_wrapper.call(
        "multiply", matrix._java_matrix_wrapper._java_model, splits
    )
    return BlockMatrix(product, width, width).toLocalMatrix().toArray()


def column_totals(rows: DataFrame, vector_col: str) -> tuple[int, list[int]]:
    """Number of rows and exact sum of each dimension; all vectors have one length."""
    width = (rows.select(F.size(vector_col)).first() or [0])[0]
    n, *sums = rows.agg(F.count("*"), *[F.sum(F.col(vector_col)[i]) for i in range(width)]).first()
    return n, sums


def whiten(rows: DataFrame, vector_col: str, components: int = 8) -> DataFrame:
    """Project every row on the first principal components, each scaled to unit variance.

    ``rows`` holds integer vectors of one length (see ``finite_vectors``).
    Returns its columns with one row per component: ``component`` from 1,
    ``whitened``, ``explained`` (share of the variance) and
    ``identity_error``, the largest absolute entry of the result's covariance
    minus the identity. Existing columns of these names are replaced. Components without variance can't
    be scaled and are left out, so equal vectors, or a single one, give no
    rows. Repeated rows count separately.
    """
    added = ["component", "whitened", "explained", "identity_error"]
    kept = [c for c in rows.columns if c not in added]
    data = _numbered(rows.select(F.struct(*kept).alias("row"), F.col(vector_col).alias("x")))
    spark = rows.sparkSession

    n, sums = column_totals(data, "x")
    width, explained = len(sums), []
    if n:
        means = _literals([s / n for s in sums])
        centred = F.zip_with("x", means, lambda x, mean: x - mean)
        vectors = data.select("index", array_to_vector(centred).alias("vector"))
        vectors = MLUtils.convertVectorColumnsFromML(vectors, "vector")
        matrix = IndexedRowMatrix(vectors, n, width).toBlockMatrix(ROWS_PER_BLOCK, width)
        variances, axes = np.linalg.eigh(_scatter(matrix) / n)
        variances, axes = variances[::-1], axes[:, ::-1]
        noise = variances[0] * width * np.finfo(float).eps * 16
        used = int((variances[:components] > noise).sum())
        basis = axes[:, :used] / np.sqrt(variances[:used])
        explained = (variances[:used] / variances.sum()).tolist()
    if not explained:
        empty = "component int, whitened double, explained double, identity_error double"
        return rows.select(*kept).limit(0).join(spark.createDataFrame([], empty))

    local = DenseMatrix(width, len(explained), basis.ravel(order="F"))
    block = spark.sparkContext.parallelize([((0, 0), local)], 1)
    product = matrix.multiply(BlockMatrix(block, width, len(explained), width, len(explained)))
    projected = callMLlibFunc("getIndexedRows", product.toIndexedRowMatrix()._java_matrix_wrapper._java_model)
    projected = staged(projected.select("index", vector_to_array("vector").alias("w")), "projections")

    k = range(len(explained))
    covariances = [
        F.abs(F.covar_pop(F.col("w")[i], F.col("w")[j]) - float(i == j)) for i in k for j in k[i:]
    ]
    error = max(projected.agg(*covariances).first())
    parts = F.posexplode(F.arrays_zip(F.col("w").alias("w"), _literals(explained).alias("share")))
    return (
        data.join(projected, "index")
        .select("row", parts.alias("i", "c"))
        .select(
            "row.*",
            (F.col("i") + 1).cast("int").alias("component"),
            F.col("c.w").alias("whitened"),
            F.col("c.share").alias("explained"),
            F.lit(float(error)).alias("identity_error"),
        )
    )
