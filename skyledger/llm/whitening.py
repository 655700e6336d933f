"""Whitening of embeddings by their leading components.

Sums and covariances are gathered by partition. The components of the covariance
come from spectral divide and conquer: the polar factor of the shifted matrix,
found by dynamically weighted Halley steps with QR, tells the invariant subspace
above the shift from the one below; each is split again until single components
are left.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.storage import stored
from skyledger.session import new_workspace
from skyledger.sources.tables import read_table

_EPS = np.finfo(float).eps
#: Scaled entries beyond this size count as this size.
_LARGEST = 2.0**41


def polar_factor(a: np.ndarray) -> np.ndarray:
    """The orthogonal polar factor of a symmetric matrix: its eigenvectors, with the eigenvalues' signs as eigenvalues."""
    n = len(a)
    x, low = a / np.linalg.norm(a), _EPS
    for _ in range(30):
        square = low * low
        d = np.cbrt(4 * (1 - square) / square**2)
        p = np.sqrt(1 + d) + np.sqrt(8 - 4 * d + 8 * (2 - square) / (square * np.sqrt(1 + d))) / 2
        q = (p - 1) ** 2 / 4
        r = p + q - 1
        both, _ = np.linalg.qr(np.vstack([np.sqrt(r) * x, np.eye(n)]))
        new = q / r * x + (p - q / r) / np.sqrt(r) * both[:n] @ both[n:].T
        new = (new + new.T) / 2
        moved = np.linalg.norm(new - x)
        x, low = new, min(1.0, low * (p + q * square) / (1 + r * square))
        if low > 1 - 10 * _EPS and moved < 1e-8:
            break
    return x


def leading_components(a: np.ndarray, wanted: int, floor: float | None = None) -> np.ndarray:
    """Unit eigenvectors, as columns, of the `wanted` greatest eigenvalues of a symmetric matrix, greatest first."""
    n = len(a)
    mean = np.trace(a) / n
    floor = 4 * _EPS * np.linalg.norm(a) if floor is None else floor
    if n == 1 or np.linalg.norm(a - mean * np.eye(n)) <= floor:
        return np.eye(n)[:, :wanted]
    best = None
    # The mean of the diagonal always lies between two eigenvalues; a shift that hits one is passed over.
    for shift in (np.median(np.diag(a)), mean, mean + np.ptp(np.diag(a)) / 7, mean - np.ptp(np.diag(a)) / 7):
        projector = (polar_factor(a - shift * np.eye(n)) + np.eye(n)) / 2
        above = round(np.trace(projector))
        if not 0 < above < n:
            continue
        start = projector @ np.random.default_rng(n).standard_normal((n, above))
        basis, _ = np.linalg.qr(projector @ np.linalg.qr(start)[0], mode="complete")
        turned = basis.T @ a @ basis
        rest = np.linalg.norm(turned[above:, :above])
        if best is None or rest < best[0]:
            best = rest, above, basis, turned
        if rest <= floor * n:
            break
    _, above, basis, turned = best
    upper = basis[:, :above] @ leading_components((turned[:above, :above] + turned[:above, :above].T) / 2, wanted, floor)
    if above >= wanted:
        return upper
    lower = leading_components((turned[above:, above:] + turned[above:, above:].T) / 2, wanted - above, floor)
    return np.hstack([upper, basis[:, above:] @ lower])


def _matrix(batch: pa.RecordBatch, column: str, width: int) -> np.ndarray:
    return batch.column(column).flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _summed(parts: DataFrame, size: int) -> np.ndarray:
    """Element-wise sums over one array for each partition."""
    rows = parts.select(F.posexplode("part")).groupBy("pos").agg(F.sum("col").alias("sum")).collect()
    out = np.zeros(size, object)
    for row in rows:
        out[row.pos] = row.sum
    return out


def covariance(vectors: DataFrame, column: str, width: int, n: int, centre: np.ndarray) -> np.ndarray:
    """Covariance with divisor n about the mean; `centre` lies near the mean and is taken off before multiplying."""
    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width + 1, width))
        for batch in batches:
            x = _matrix(batch, column, width) - centre
            total += np.vstack([x.T @ x, x.sum(0)])
        yield pa.RecordBatch.from_arrays([pa.array([total.ravel()], pa.list_(pa.float64()))], ["part"])

    total = _summed(vectors.select(column).mapInArrow(products, "part array<double>"), (width + 1) * width).astype(float).reshape(-1, width)
    return total[:-1] / n - np.outer(total[-1] / n, total[-1] / n)


def whiten(spark: SparkSession, vectors: DataFrame, path: str, id_col: str = "vec_id", vector_col: str = "embedding", components: int = 8, scale: int = 1024, offset: int = 100_000) -> DataFrame:
    """Vectors in the directions of greatest variance, each with unit variance over the table.

    Entries c are taken as the integers floor(scale * c) + offset. Vectors that are
    null, hold null or non-finite entries, or have another length than most (the
    longer of two equally frequent ones) are left out. Returns for each other row
    `id`, `n` (rows used), `deviation` (sum over dimensions of (n x - S)² for sums
    S; null if it passes 64 bits), `whitened` (an array by component), `explained`
    (each component's share of all variance) and `identity_error` (how far the
    covariance of the result is from the identity). Directions without variance
    give no component. Equal rows count each. Work tables lie below `path`.
    """
    finite = F.forall(vector_col, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    source = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias(vector_col)).where(finite & (F.size(vector_col) > 0))
    source = source.select("id", F.col(vector_col).alias("vector"))
    sizes = source.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    shape = f"{source.schema['id'].dataType.simpleString()}, n long, deviation long, whitened array<double>"
    if sizes is None:
        return spark.createDataFrame([], f"id {shape}, explained array<double>, identity_error double")
    width, n = sizes.width, sizes["count"]
    source = source.where(F.size("vector") == width)

    def integers(batch: pa.RecordBatch) -> np.ndarray:
        return np.clip(np.floor(scale * _matrix(batch, "vector", width)) + offset, -_LARGEST, _LARGEST).astype(np.int64)

    def scaled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = integers(batch)
            lists = pa.ListArray.from_arrays(np.arange(0, x.size + 1, width, dtype=np.int32), x.ravel())
            yield pa.RecordBatch.from_arrays([batch.column("id"), lists], ["id", "x"])

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum((_matrix(batch, "x", width).sum(0) for batch in batches), np.zeros(width, np.int64))
        yield pa.RecordBatch.from_arrays([pa.array([total], pa.list_(pa.int64()))], ["part"])

    whole = stored(source.mapInArrow(scaled, f"id {source.schema['id'].dataType.simpleString()}, x array<long>"), f"{path}/integers")
    total = _summed(whole.select("x").mapInArrow(sums, "part array<long>"), width)
    centre = np.array([(2 * s + n) // (2 * n) for s in total], np.int64)
    spread = covariance(whole, "x", width, n, centre)
    trace = np.trace(spread)
    axes = leading_components(spread, min(components, width)) if trace > 0 else np.empty((width, 0))
    variances = np.einsum("ik,ij,jk->k", axes, spread, axes)
    order = [k for k in np.argsort(-variances, kind="stable") if variances[k] > 1e-10 * trace]
    axes, variances = axes[:, order], variances[order]
    # The mean less its nearest integers, and n x - S as n (x - centre) less what that leaves of S.
    left = np.array([s - n * int(c) for s, c in zip(total, centre)], np.int64)

    def projected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch, "x", width) - centre
            flat = ((x - left / n) @ axes / np.sqrt(variances)).ravel()
            lists = pa.ListArray.from_arrays(np.arange(0, len(x) * len(order) + 1, len(order), dtype=np.int32) if order else np.zeros(len(x) + 1, np.int32), flat)
            too_large = ((x * float(n) - left) ** 2).sum(1) >= 2.0**63
            deviation = pa.array(((x * n - left) ** 2).sum(1), mask=too_large)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(np.full(len(x), n)), deviation, lists], ["id", "n", "deviation", "whitened"])

    result = stored(whole.mapInArrow(projected, f"id {shape}"), f"{path}/whitened")
    error = np.abs(covariance(result, "whitened", len(order), n, np.zeros(len(order))) - np.eye(len(order))).max() if order else None
    return result.withColumns({"explained": F.lit((variances / trace).tolist()).cast("array<double>") if order else F.array().cast("array<double>"), "identity_error": F.lit(error).cast("double")})


def whitened_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The first eight whitened components of every usable embedding, one row each."""
    found = whiten(spark, read_table(spark, sf_dir, "embeddings"), new_workspace(spark, "whitening"))
    parts = F.posexplode(F.arrays_zip("whitened", "explained"))
    return found.select("id", "n", "deviation", "identity_error", parts).select(
        F.col("id").alias("vec_id"), (F.col("pos") + 1).alias("component"), "n", "deviation", "col.whitened", "col.explained", "identity_error"
    )
