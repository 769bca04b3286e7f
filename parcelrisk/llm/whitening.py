"""Whitened principal components of embeddings, from an exact covariance.

Entries are rounded down to integers.  Each task shifts its rows so that no entry is negative and
slices them into bit planes: one packed bit string per dimension and bit, with a bit for each row.
The sum over rows of a product of two dimensions is then a weighted count of the bits that two
planes share, so the sums are exact whatever the number of rows, and they are centred as integers
before anything is rounded.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCALE = 1024
OFFSET = 100_000
# Rows sliced at a time; the planes of 64 dimensions then fit a core's cache.
SLICED_ROWS = 8192
# Larger entries would not be exact as integers; they count as not finite.
LARGEST_ENTRY = 2.0**33
# Directions with less than this share of the largest variance hold rounding only.
FLAT = 1e-11
RESULT = ("vec_id long, component int, n long, deviation long, whitened double, explained double, "
          "identity_error double")


def integer_rows(vectors: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Which vectors are usable, and their entries as integers."""
    usable = pc.fill_null(pc.equal(pc.list_value_length(vectors), width), False)
    entries = vectors.filter(usable).flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, width)
    exact = (np.abs(entries) < LARGEST_ENTRY).all(axis=1)
    usable = usable.to_numpy(zero_copy_only=False)
    usable[usable] = exact
    return usable, np.floor(entries[exact] * SCALE).astype(np.int64) + OFFSET


def bit_planes(rows: np.ndarray) -> np.ndarray:
    """Words of 64 rows for each dimension and bit of non-negative integers."""
    bits = max(1, int(rows.max()).bit_length())
    padded = np.zeros((-(-len(rows) // 64) * 64, rows.shape[1]), np.int64)
    padded[:len(rows)] = rows
    planes = (padded.T[:, None, :] >> np.arange(bits)[None, :, None] & 1).astype(bool)
    return np.ascontiguousarray(np.packbits(planes, axis=2)).view(np.uint64)


def cross_products(rows: np.ndarray) -> np.ndarray:
    """Sum over rows of the product of each two dimensions, as Python integers."""
    lowest = rows.min(axis=0)
    shifted = rows - lowest
    planes = bit_planes(shifted)
    width, bits, _ = planes.shape
    # Sums that might outgrow 64 bits are weighed as Python integers.
    fits = 2 * bits + len(rows).bit_length() < 63
    weights = np.array([1 << b for b in range(bits)], np.int64 if fits else object)
    products = np.zeros((width, width), object)
    for i in range(width):
        for bit in range(bits):
            shared = np.bitwise_count(planes[i, bit] & planes[i:]).sum(axis=2, dtype=np.int64)
            products[i, i:] += (shared * weights).sum(axis=1) * weights[bit]
    products = np.triu(products) + np.triu(products, 1).T
    low, sums = lowest.astype(object), shifted.sum(axis=0).astype(object)
    return products + np.outer(low, sums) + np.outer(sums, low) + len(rows) * np.outer(low, low)


def moments(vectors: DataFrame, width: int) -> tuple[int, np.ndarray, np.ndarray]:
    """Number of usable rows, and the exact sums and cross-products of their integer entries.

    Each task sends one number per pair of dimensions; Spark adds them up.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A leading column of ones turns counts and sums into cross-products as well.
        total = np.zeros((width + 1, width + 1), object)
        for batch in batches:
            rows = integer_rows(batch.column("embedding"), width)[1]
            for at in range(0, len(rows), SLICED_ROWS):
                part = rows[at:at + SLICED_ROWS]
                total[0, 0] += len(part)
                total[0, 1:] += part.sum(axis=0).astype(object)
                total[1:, 1:] += cross_products(part)
        if total[0, 0]:
            i, j = np.triu_indices(width + 1)
            yield pa.RecordBatch.from_arrays(
                [pa.array(i, pa.int32()), pa.array(j, pa.int32()),
                 pa.array(map(Decimal, total[i, j]), pa.decimal128(38, 0))], ["i", "j", "total"])

    found = (vectors.select("embedding").mapInArrow(run, "i int, j int, total decimal(38,0)")
             .groupBy("i", "j").agg(F.sum("total").alias("total")).collect())
    total = np.zeros((width + 1, width + 1), object)
    for i, j, value in found:
        total[i, j] = total[j, i] = int(value)
    return total[0, 0], total[0, 1:], total[1:, 1:]


def principal_axes(n: int, sums: np.ndarray, products: np.ndarray, components: int) -> tuple[np.ndarray, ...]:
    """Variances by falling size, their share of the whole, scaled axes and the largest error.

    The error is that of the whitened rows' covariance against the identity.
    """
    centred = n * products - np.outer(sums, sums)
    covariance = np.array([[int(v) / n**2 for v in row] for row in centred])
    variances, axes = np.linalg.eigh(covariance)
    order = np.argsort(-variances)[:components]
    order = order[variances[order] > FLAT * max(variances[-1], 0)]
    variances, axes = variances[order], axes[:, order] / np.sqrt(variances[order])
    error = np.abs(axes.T @ covariance @ axes - np.eye(len(order))).max(initial=0)
    return variances / max(np.trace(covariance), np.finfo(float).tiny), axes, error


def deviations(rows: np.ndarray, n: int, sums: np.ndarray) -> np.ma.MaskedArray:
    """Per row, the sum over dimensions of ``(n * x - sum)**2``; masked where it outgrows 64 bits."""
    word = 1 << 64
    mean = np.array([int(s) // n for s in sums])
    rest = [int(s) % n for s in sums]
    near = (rows - mean).astype(np.uint64)
    # Arithmetic modulo 2**64 is exact for every result below it, whatever the terms in between.
    terms = near * np.uint64(n % word) - np.array([r % word for r in rest], np.uint64)
    exact = (terms * terms).sum(axis=1, dtype=np.uint64).view(np.int64)
    size = ((rows - mean - np.array([r / n for r in rest])) ** 2).sum(axis=1) * float(n) ** 2
    return np.ma.array(exact, mask=size >= 2.0**63)


def whiten(vectors: DataFrame, components: int = 8) -> DataFrame:
    """Each vector's first ``components`` principal components, scaled to variance 1.

    Takes ``vec_id, embedding``; other columns are ignored.  One row per vector and component, with
    the component's share of the whole variance (``explained``), the number of vectors ``n``, the
    vector's squared distance from the mean times n squared (``deviation``, null beyond 64 bits) and
    ``identity_error``, the largest error of the result's covariance.  Vectors that are null or hold
    a null, infinite or not-a-number entry are left out, as are those of another length than most
    (of the longer one on a tie).  Repeated rows count and come back as often as they occur.
    Components without variance are left out, so equal vectors or a single one give no rows.
    """
    spark = vectors.sparkSession
    vectors = vectors.select(F.col("vec_id").cast("long"), "embedding")
    lengths = vectors.where(F.size("embedding") > 0).groupBy(F.size("embedding").alias("width")).count()
    most = lengths.orderBy(F.desc("count"), F.desc("width")).first()
    n, sums, products = moments(vectors, most.width) if most else (0, None, None)
    if not n:
        return spark.createDataFrame([], RESULT)
    explained, axes, error = principal_axes(n, sums, products, components)
    kept, width = len(explained), most.width
    mean = np.array([int(s) // n for s in sums])
    rest = np.array([int(s) % n / n for s in sums])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            usable, rows = integer_rows(batch.column("embedding"), width)
            if not len(rows) or not kept:
                continue
            ids = batch.column("vec_id").filter(pa.array(usable)).to_numpy(zero_copy_only=False)
            far = deviations(rows, n, sums).repeat(kept)
            arrays = [pa.array(ids.repeat(kept), pa.int64(), from_pandas=True),
                      pa.array(np.tile(np.arange(1, kept + 1), len(rows)), pa.int32()),
                      pa.array(far.data, pa.int64(), mask=np.ma.getmaskarray(far)),
                      pa.array(((rows - mean - rest) @ axes).ravel()),
                      pa.array(np.tile(explained, len(rows)))]
            yield pa.RecordBatch.from_arrays(arrays, ["vec_id", "component", "deviation", "whitened", "explained"])

    return (vectors.mapInArrow(run, "vec_id long, component int, deviation long, whitened double, explained double")
            .select("vec_id", "component", F.lit(n).cast("long").alias("n"), "deviation", "whitened", "explained",
                    F.lit(float(error)).alias("identity_error")))


def whitening_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first eight whitened components of every embedding."""
    return whiten(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
