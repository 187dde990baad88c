"""Whitening of embeddings: uncorrelated components of unit variance.

The different vectors, centred, are the blocks of a distributed matrix. Its
transpose times itself gives the scatter, whose few numbers are decomposed on
the driver; multiplying the blocks by the whitening matrix projects the rows.

Vectors are rounded to a fixed grid of whole numbers first. Counts, sums and
distances from the mean are then exact, and copies count once however they
were computed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.mllib.linalg import DenseMatrix, Matrix
from pyspark.mllib.linalg.distributed import BlockMatrix
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from cohortkit.llm.tables import read_table
from cohortkit.operators.lookup import attach_by_key
from cohortkit.session import stored
from cohortkit.sources.positions import with_positions

# Numbers in a block: a megabyte of them.
BLOCK_NUMBERS = 1 << 17
# Blocks of either factor that one task multiplies.
BLOCKS_PER_TASK = 16
SCHEMA = "vec_id bigint, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"


@dataclass(frozen=True)
class Blocks:
    """Rows numbered from 0, dealt to blocks of equal height."""

    rows: DataFrame  # row, centred
    n_rows: int
    width: int

    @property
    def height(self) -> int:
        return max(1, BLOCK_NUMBERS // self.width)

    @property
    def count(self) -> int:
        return math.ceil(self.n_rows / self.height)

    def matrix(self, across: int) -> BlockMatrix:
        """The blocks side by side, `across` in a row; 1 puts them all below each other."""
        height, width = self.height, self.width
        block = F.floor(F.col("row") / height)
        places = self.rows.groupBy(F.floor(block / across).cast("int").alias("i"), (block % across).cast("int").alias("j"))
        members = places.agg(F.sort_array(F.collect_list(F.struct("row", "centred"))).alias("members"))

        def build(row: Row) -> tuple[tuple[int, int], Matrix]:
            values = np.zeros((height, width))
            values[: len(row.members)] = [member.centred for member in row.members]
            return (row.i, row.j), DenseMatrix(height, width, values.ravel(order="F"))

        return BlockMatrix(members.rdd.map(build), height, width, math.ceil(self.count / across) * height, across * width)


def scatter(blocks: Blocks) -> np.ndarray:
    """Sums of the products of every two columns.

    All blocks add to one result, so the sum is split among tasks; Spark offers
    that for the product of block matrices, but not yet by a name in Python.
    """
    matrix = blocks.matrix(across=1)
    splits = math.ceil(blocks.count / BLOCKS_PER_TASK)
    product = matrix.transpose()._java_matrix_wrapper.call("multiply", matrix._java_matrix_wrapper._java_model, splits)
    return BlockMatrix(product, blocks.width, blocks.width).toLocalMatrix().toArray()


def project(blocks: Blocks, onto: np.ndarray) -> DataFrame:
    """row and projected: every row times the matrix `onto`.

    The blocks form a square, since Spark deals the result to tasks by rows and
    columns of blocks alike. The right factor repeats `onto` along its diagonal.
    """
    spark, across, height = blocks.rows.sparkSession, math.ceil(math.sqrt(blocks.count)), blocks.height
    width, kept = onto.shape
    diagonal = spark.sparkContext.parallelize(range(across)).map(lambda j: ((j, j), DenseMatrix(width, kept, onto.ravel(order="F"))))
    product = blocks.matrix(across).multiply(BlockMatrix(diagonal, width, kept, across * width, across * kept))

    def rows(block: tuple[tuple[int, int], Matrix]) -> Iterator[tuple[int, list[float]]]:
        (i, j), values = block
        return (((i * across + j) * height + place, row) for place, row in enumerate(values.toArray().tolist()))

    return spark.createDataFrame(product.blocks.flatMap(rows), "row bigint, projected array<double>")


def on_grid(embeddings: DataFrame, scale: int = 64, shift: int = 1_000_000) -> DataFrame:
    """vec_id and x, the vector in whole numbers: floor(scale * entry) + shift.

    Vectors that are null, empty, or hold null or non-finite entries go. So do
    those of another length than most, the longer of two equally common ones.
    """
    vectors = embeddings.select(F.col("vec_id").cast("bigint").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector"))
    # A null or a NaN makes the comparison null or false.
    sound = F.forall("vector", lambda entry: F.coalesce(F.abs(entry) < F.lit(float("inf")), F.lit(False)))
    vectors = vectors.where(sound & (F.size("vector") > 0))
    usual = vectors.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    grid = F.transform("vector", lambda entry: F.floor(entry * scale) + F.lit(shift).cast("bigint"))
    return vectors.where(F.size("vector") == (usual["size"] if usual else 0)).select("vec_id", grid.alias("x"))


def whiten(embeddings: DataFrame, max_components: int = 16) -> DataFrame:
    """Whitened components of every sound vector, a row for each.

    vec_id; component, from 1 by falling variance; n, the number of different
    vectors, over which all means and covariances are taken; deviation, the
    squared distance of n times the vector from the sum of all (null beyond 64
    bits); whitened, the component's value; explained, its share of the
    variance; identity_error, how far the whitened covariance is from the
    identity at most.

    Components without variance can't be whitened and are left out, so equal
    vectors alone give no rows, as does an empty table. Repeated and null ids
    keep their rows. See `on_grid` for vectors that are left out.
    """
    spark = embeddings.sparkSession
    rows = stored(on_grid(embeddings), "grid-vectors")
    distinct = with_positions(stored(rows.groupBy("x").agg(F.count(F.lit(1)).alias("copies")), "distinct-vectors"), "place")
    sums = distinct.select(F.posexplode("x").alias("dimension", "x")).groupBy("dimension").agg(F.sum("x").alias("total"), F.count(F.lit(1)).alias("n"))
    totals = sorted(sums.collect())
    if not totals:
        return spark.createDataFrame([], SCHEMA)
    n = totals[0].n
    total = F.array(*(F.lit(one.total) for one in totals))
    off = F.zip_with("x", total, lambda x, s: F.lit(n).cast("decimal(19,0)") * x - s)
    squares = F.aggregate(off, F.lit(0).cast("decimal(38,0)"), lambda found, d: (found + d.cast("decimal(19,0)") * d.cast("decimal(19,0)")).cast("decimal(38,0)"))
    centred = F.transform(off, lambda d: d.cast("double") / n)
    numbered = stored(distinct.select((F.col("place") - 1).alias("row"), "x", "copies", centred.alias("centred"), squares.try_cast("bigint").alias("deviation")), "centred-vectors")
    blocks = Blocks(numbered.select("row", "centred"), n, len(totals))

    covariance = scatter(blocks) / n
    variances, directions = np.linalg.eigh(covariance)
    falling = np.argsort(-variances)[:max_components]
    kept = falling[variances[falling] > variances.max() * len(totals) * np.finfo(float).eps]
    if not len(kept):
        return spark.createDataFrame([], SCHEMA)
    projected = stored(project(blocks, directions[:, kept] / np.sqrt(variances[kept])).where(F.col("row") < n), "whitened-vectors")
    whitened = Blocks(projected.select("row", F.col("projected").alias("centred")), n, len(kept))
    error = float(np.abs(scatter(whitened) / n - np.eye(len(kept))).max())

    found = numbered.select("row", "x", "copies", "deviation").join(projected, "row")
    attached = attach_by_key(rows, found, ["x"], weight="copies", values=["deviation", "projected"])
    shares = F.array(*(F.lit(float(share)) for share in variances[kept] / np.trace(covariance)))
    components = attached.select("vec_id", "deviation", F.posexplode("projected").alias("place", "whitened"))
    return components.select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(n).cast("bigint").alias("n"),
        "deviation",
        "whitened",
        F.element_at(shares, F.col("place") + 1).alias("explained"),
        F.lit(error).alias("identity_error"),
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 16 whitened components of all embeddings."""
    return whiten(read_table(spark, data_dir, "embeddings"))
