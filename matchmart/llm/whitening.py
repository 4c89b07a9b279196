"""Embedding whitening with principal components found by a Jacobi-Davidson method.

The covariance matrix is never built.  It is only applied to a few vectors at a time, by a pass over all
embeddings that sums centred products in every task.  A search space is rotated to its best approximate
eigenvectors; those whose residual is down to rounding are locked, and the others are corrected by a
projected equation that MINRES solves with a few more passes, for all of them together.

Embeddings are whole numbers, so their sums and deviations are exact, and a large common offset costs
no digits: every value is centred before anything is multiplied.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchmart.sources.checkpoint import reliable_checkpoint

BLOCK_ROWS = 4096
EPS = np.finfo(float).eps

Product = Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class Whitening:
    """``components`` has one column for each eigenvalue, largest first."""

    n: int
    sums: np.ndarray
    trace: float
    values: np.ndarray
    components: np.ndarray
    identity_error: float


def _blocks(vectors: DataFrame, column: str) -> DataFrame:
    """rows, width and the values of up to 4096 vectors as one binary value."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK_ROWS):
                part = batch.column(0).slice(start, BLOCK_ROWS)
                widths = part.value_lengths().to_numpy()
                for width in np.unique(widths).tolist():
                    values = part.filter(pa.array(widths == width)).flatten().to_numpy().astype(np.int64)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([int((widths == width).sum())]), pa.array([width]), pa.array([values.tobytes()], pa.binary())], ["rows", "width", "block"])

    return vectors.select(column).mapInArrow(pack, "rows long, width long, block binary")


def _summed(blocks: DataFrame, size: int, kind: type, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum of ``part(block)``, an array of ``size`` numbers, over all blocks; added up by Spark."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, kind)
        for batch in batches:
            for rows, block in zip(batch.column("rows").to_pylist(), batch.column("block")):
                total += part(np.frombuffer(block.as_buffer(), np.int64).reshape(rows, -1)).ravel()
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size), pa.int32()), pa.array(total)], ["cell", "value"])

    name = "long" if kind is np.int64 else "double"
    out = np.zeros(size, kind)
    for cell, value in blocks.mapInArrow(add, f"cell int, value {name}").groupBy("cell").agg(F.sum("value")).collect():
        out[cell] = value
    return out


def _orthonormal(new: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """An orthonormal basis of what ``new`` adds to ``basis``; columns that add nothing are dropped."""
    for _ in range(2):
        new = new - basis @ (basis.T @ new)
        norms = np.linalg.norm(new, axis=0)
        new = new[:, norms > 0] / norms[norms > 0]
    left, size, _ = np.linalg.svd(new, full_matrices=False)
    left = left[:, size > 1e-8]
    left = left - basis @ (basis.T @ left)
    return np.linalg.qr(left)[0]


def _minres(apply: Product, right: np.ndarray, steps: int) -> np.ndarray:
    """Approximate solutions of apply(x) = right by MINRES, each column a system of its own.

    The residual of each step is made smallest in the space of the applied directions.
    """
    x, residual = np.zeros_like(right), right.copy()
    directions: list[tuple[np.ndarray, np.ndarray]] = []
    step = residual
    for _ in range(steps):
        image = apply(step)
        for past, past_image in directions[-2:]:  # a symmetric operator needs the last two only
            share = (image * past_image).sum(0)
            step, image = step - share * past, image - share * past_image
        size = np.linalg.norm(image, axis=0)
        keep = size > 1e-14 * np.maximum(np.linalg.norm(right, axis=0), 1e-300)
        scale = np.where(keep, 1 / np.where(keep, size, 1), 0)
        step, image = step * scale, image * scale
        share = (residual * image).sum(0)
        x, residual = x + share * step, residual - share * image
        directions.append((step, image))
        step = image
    return x


def leading_pairs(product: Product, width: int, k: int, inner_steps: int = 4, rounds: int = 60) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest eigenvalues and their unit eigenvectors of a symmetric operator.

    ``product`` applies it to the columns of a matrix.  Residuals end at the rounding of the products.
    """
    k = min(k, width)
    space = np.linalg.qr(np.random.default_rng(0).standard_normal((width, min(width, k + 4))))[0]
    images = product(space)
    locked = 0
    for _ in range(rounds):
        # Locked vectors are the first columns and stay; the rest of the space is rotated.
        inner = space[:, locked:].T @ images[:, locked:]
        values, turn = np.linalg.eigh((inner + inner.T) / 2)
        turn = turn[:, ::-1]
        space = np.concatenate([space[:, :locked], space[:, locked:] @ turn], 1)
        images = np.concatenate([images[:, :locked], images[:, locked:] @ turn], 1)
        values = (space * images).sum(0)
        residuals = images - space * values
        sizes = np.linalg.norm(residuals, axis=0)
        done = sizes <= 16 * EPS * np.sqrt(width) * max(np.abs(values).max(), 1e-300)
        while locked < k and done[locked]:
            locked += 1
        if locked == k or space.shape[1] == width:
            break
        open_ = [i for i in range(locked, k) if not done[i]]
        kept = space[:, :k]

        def corrected(x: np.ndarray) -> np.ndarray:
            x = x - kept @ (kept.T @ x)
            x = product(x) - x * values[open_]
            return x - kept @ (kept.T @ x)

        right = -residuals[:, open_]
        new = _minres(corrected, right - kept @ (kept.T @ right), inner_steps)
        if space.shape[1] + len(open_) > max(4 * k, k + 32) and space.shape[1] > k:
            space, images = space[:, :k], images[:, :k]  # start again from the best approximations
        new = _orthonormal(new, space)
        if not new.shape[1]:
            break
        space, images = np.concatenate([space, new], 1), np.concatenate([images, product(new)], 1)
    order = np.argsort(-values[:k], kind="stable")
    return values[:k][order], space[:, :k][:, order]


def fit(vectors: DataFrame, column: str, k: int = 32) -> Whitening:
    """Principal components of all vectors of whole numbers in ``column``, which holds no nulls.

    Components whose variance is no more than rounding are left out, so equal vectors give none, and
    neither does an empty table.  Vectors of different lengths raise an error.
    """
    blocks = reliable_checkpoint(_blocks(vectors, column), "vector-blocks")
    n, width, widest = blocks.agg(F.coalesce(F.sum("rows"), F.lit(0)), F.coalesce(F.min("width"), F.lit(0)), F.coalesce(F.max("width"), F.lit(0))).first()
    if width != widest:
        raise ValueError(f"vectors have {width} to {widest} entries")
    if not n or not width:
        return Whitening(n, np.zeros(width, np.int64), 0.0, np.zeros(0), np.zeros((width, 0)), 0.0)
    sums = _summed(blocks, width, np.int64, lambda x: x.sum(0))
    base, rest = sums // n, (sums % n) / n

    def centred(x: np.ndarray) -> np.ndarray:
        return (x - base) - rest

    def product(v: np.ndarray) -> np.ndarray:
        def part(x: np.ndarray) -> np.ndarray:
            x = centred(x)
            return x.T @ (x @ v)
        return _summed(blocks, v.size, float, part).reshape(v.shape) / n

    trace = _summed(blocks, 1, float, lambda x: (centred(x) ** 2).sum(keepdims=True)).item() / n
    values, components = leading_pairs(product, width, k)
    real = values > width * EPS * max(trace, 0)
    values, components = values[real], components[:, real]
    size = len(values)
    error = 0.0
    if size:
        def spread(x: np.ndarray) -> np.ndarray:
            w = centred(x) @ (components / np.sqrt(values))
            return w.T @ w
        error = float(np.abs(_summed(blocks, size * size, float, spread).reshape(size, size) / n - np.eye(size)).max())
    return Whitening(n, sums, trace, values, components, error)


def transform(vectors: DataFrame, model: Whitening, id_col: str, column: str) -> DataFrame:
    """One row per vector and component, numbered from 1.

    ``whitened`` is the centred vector on the component in units of its standard deviation, ``deviation``
    the exact sum over all entries of (n x - sum)^2, null where a long can't hold it, and ``explained`` the
    component's share of the variance.  Repeated rows are transformed each for itself.
    """
    shared = vectors.sparkSession.sparkContext.broadcast(model)
    size = len(model.values)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        axes = m.components / np.sqrt(m.values)
        explained = m.values / m.trace if size else m.values
        for batch in batches:
            for start in range(0, batch.num_rows if size else 0, BLOCK_ROWS):
                part = batch.slice(start, BLOCK_ROWS)
                x = part.column("x").flatten().to_numpy().astype(np.int64).reshape(part.num_rows, -1)
                off = m.n * x - m.sums
                fits = (off.astype(float) ** 2).sum(1) < 2.0**63 * (1 - 1e-9)
                each = lambda v: np.repeat(v, size)
                rows = np.arange(part.num_rows)
                yield pa.RecordBatch.from_arrays([
                    part.column("id").take(pa.array(each(rows))), pa.array(np.tile(np.arange(1, size + 1, dtype=np.int32), len(rows))),
                    pa.array(each((off**2).sum(1)), mask=~each(fits)), pa.array(((off / m.n) @ axes).ravel()), pa.array(np.tile(explained, len(rows))),
                ], ["id", "component", "deviation", "whitened", "explained"])

    source = vectors.select(F.col(id_col).alias("id"), F.col(column).alias("x"))
    kind = source.schema["id"].dataType.simpleString()
    out = source.mapInArrow(project, f"id {kind}, component int, deviation long, whitened double, explained double")
    return out.select(F.col("id").alias(id_col), "component", F.lit(model.n).cast("long").alias("n"), "deviation", "whitened", "explained",
                      F.lit(model.identity_error).alias("identity_error"))


def usable(vectors: DataFrame, column: str) -> DataFrame:
    """Rows whose vector is there and holds finite numbers only."""
    finite = F.forall(column, lambda c: F.coalesce((c.cast("double") - c.cast("double")) == 0, F.lit(False)))
    return vectors.where(F.col(column).isNotNull() & finite)
