"""Whitened coordinates of embeddings: uncorrelated, with unit variance, strongest direction first.

The directions come from a Golub-Kahan-Lanczos bidiagonalisation of the centred vectors. Spark
multiplies the matrix with one vector after another; the driver holds a few vectors as long as
an embedding, never a row of the table.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.common import summed
from quarry.operators.lineage import saved
from quarry.session import read_table

N_COMPONENTS = 16
# Entries become whole numbers floor(STEPS * entry) + SHIFT, so that sums over any number of rows are exact.
STEPS, SHIFT = 64, 1_000_000
LARGEST_ENTRY = 1e9
BLOCK_ROWS = 4096


@dataclass(frozen=True)
class Whitening:
    """Fitted on ``n`` vectors with these ``sums``; ``components`` holds a unit vector in each row."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float
    identity_error: float = 0.0


def whole_vectors(rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``vec_id, x``: each vector in whole numbers.

    Null vectors and those with a null or non-finite entry are left out, as are vectors whose
    length differs from the most frequent one (the shorter on a tie). Entries beyond a billion
    count as a billion.
    """
    vector = F.col(vector_col).cast("array<double>")
    finite = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    kept = rows.filter(finite)
    length = kept.groupBy(F.size(vector_col).alias("size")).count().orderBy(F.desc("count"), "size").first()
    bound = F.lit(LARGEST_ENTRY)
    x = F.transform(vector, lambda c: F.floor(STEPS * F.greatest(F.least(c, bound), -bound)) + SHIFT)
    return kept.filter(F.size(vector_col) == (length["size"] if length else 0)).select(F.col(id_col).alias("vec_id"), x.alias("x"))


def matrix(lists: pa.Array) -> np.ndarray:
    """Lists of one length as the rows of a matrix."""
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def centred_blocks(vectors: DataFrame, n: int, sums: np.ndarray) -> DataFrame:
    """``block``: the vectors less their mean, some thousand to a row, as doubles."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK_ROWS):
                x = matrix(batch.column("x").slice(start, BLOCK_ROWS))
                yield pa.record_batch([pa.array([((n * x - sums) / n).tobytes()])], ["block"])

    return saved(vectors.mapInArrow(run, "block binary"), "centred")


def orthogonal(v: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """``v`` without its part in the span of the rows of ``basis``; the second turn removes rounding errors."""
    for _ in range(2):
        v = v - basis.T @ (basis @ v)
    return v


def bidiagonalised(blocks: DataFrame, size: int, steps: int) -> tuple[np.ndarray, np.ndarray, float]:
    """``B, V, s``: X V = U B for the matrix X in ``blocks``, and the sum of X's squared entries.

    B is upper bidiagonal; V and U have orthonormal columns. Every step reads the blocks once, for
    the products with X and with its transpose. U is as long as the table, so it is kept as the
    small W with U = X W, from which tasks derive their own rows of U to orthogonalise against.
    """
    random = np.random.default_rng(13)
    v = random.normal(size=size)
    v /= np.linalg.norm(v)
    V, W, Z = np.empty((0, size)), np.empty((0, size)), np.empty((0, size))
    B, beta, squares = np.zeros((steps, steps)), 0.0, 0.0
    for j in range(steps):
        q = v - beta * W[-1] if j else v

        def products(batch: pa.RecordBatch, q: np.ndarray = q, W: np.ndarray = W) -> np.ndarray:
            x = np.concatenate([np.frombuffer(block.as_py()) for block in batch.column("block")]).reshape(-1, size)
            p = x @ q
            return np.concatenate([[p @ p, np.vdot(x, x)], p @ x, (p @ x) @ W.T])

        found = summed(blocks, products)
        norm, squares, z, overlap = found[0], found[1], found[2 : 2 + size], found[2 + size :]
        norm, q, z = norm - overlap @ overlap, q - overlap @ W, z - overlap @ Z
        alpha = np.sqrt(max(norm, 0.0))
        tiny = np.sqrt(squares) * size * np.finfo(float).eps
        W, Z = np.vstack([W, q / alpha if alpha > tiny else 0 * q]), np.vstack([Z, z / alpha if alpha > tiny else 0 * z])
        V, B[j, j] = np.vstack([V, v]), alpha if alpha > tiny else 0.0
        if j + 1 < steps:
            rest = orthogonal(Z[-1], V)
            beta = np.linalg.norm(rest)
            if beta <= tiny:  # the space is used up: go on in a new direction
                rest, beta = orthogonal(random.normal(size=size), V), 0.0
            v = rest / np.linalg.norm(rest)
            B[j, j + 1] = beta
    return B, V.T, squares


def fit_whitening(vectors: DataFrame, n_components: int = N_COMPONENTS, steps: int | None = None) -> Whitening | None:
    """The strongest components of the distinct vectors ``x``, or None without any variance.

    ``steps`` defaults to the length of a vector, which gives components to double precision. Fewer
    steps read the table less often and give the strongest components approximately.
    """
    fit = saved(vectors.select("x").distinct(), "distinct-vectors")
    found = summed(fit, lambda b: np.append(matrix(b.column("x")).sum(0), b.num_rows), "long")
    if len(found) < 2:
        return None
    n, sums = int(found[-1]), found[:-1]
    blocks = centred_blocks(fit, n, sums)
    B, V, squares = bidiagonalised(blocks, len(sums), min(steps or len(sums), len(sums)))
    _, sigma, right = np.linalg.svd(B)
    some = sigma[:n_components] > np.sqrt(squares) * len(sums) * np.finfo(float).eps
    if not some.any():
        return None
    components = (right @ V.T)[:n_components][some]
    model = Whitening(n, sums, components, sigma[:n_components][some] ** 2 / n, squares / n)

    def products(batch: pa.RecordBatch) -> np.ndarray:
        x = np.concatenate([np.frombuffer(block.as_py()) for block in batch.column("block")]).reshape(-1, len(sums))
        white = x @ components.T / np.sqrt(model.variances)
        return (white.T @ white).ravel()

    covariance = summed(blocks, products).reshape(len(components), -1) / n
    error = float(np.abs(covariance - np.eye(len(components))).max())
    return Whitening(n, sums, components, model.variances, model.total_variance, error)


def whiten(vectors: DataFrame, model: Whitening | None) -> DataFrame:
    """One row per vector and component: ``vec_id, component, n, deviation, whitened, explained, identity_error``.

    ``deviation`` is the squared distance from the mean times ``n`` squared, null beyond 64 bits.
    ``explained`` is the component's share of the total variance. Repeated rows and ids each get
    their rows. Without a model, the vectors do not vary and there are no rows.
    """
    columns = "component int, n long, deviation long, whitened double, explained double, identity_error double"
    names = ["vec_id", *[c.split()[0] for c in columns.split(", ")]]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = 0 if model is None else len(model.components)
        for batch in batches if k else ():
            x = matrix(batch.column("x"))
            apart = model.n * x - model.sums
            fits = (apart.astype(float) ** 2).sum(1) < 2.0**63
            white = apart / model.n @ model.components.T / np.sqrt(model.variances)
            rows = np.repeat(np.arange(len(x)), k)
            yield pa.record_batch([
                batch.column("vec_id").take(pa.array(rows)),
                pa.array(np.tile(np.arange(1, k + 1, dtype="i4"), len(x))),
                pa.array(np.full(len(rows), model.n)),
                pa.array((apart**2).sum(1)[rows], mask=~fits[rows]),
                pa.array(white.ravel()),
                pa.array(np.tile(model.variances / model.total_variance, len(x))),
                pa.array(np.full(len(rows), model.identity_error)),
            ], names)

    return vectors.mapInArrow(run, f"vec_id {vectors.schema['vec_id'].dataType.simpleString()}, {columns}")


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The embeddings along their sixteen strongest components, fitted on all distinct vectors."""
    vectors = whole_vectors(read_table(spark, data_dir, "embeddings"))
    return whiten(vectors, fit_whitening(vectors))
