"""Whiten embeddings along their main components.

The components are the right singular vectors of the centred vectors X, found by
Golub-Kahan-Lanczos bidiagonalisation.  It alternates products X v, one number for
each row, and X'u, one number for each dimension, and keeps every new direction
orthogonal to all earlier ones.  The result is a bidiagonal matrix as small as one
vector is wide, whose singular values and vectors give those of X.

The long directions u are never stored.  Each is X w for a short vector w, so a
task computes its rows' part of X w and of X'(X w) in the same pass, and only sums
as wide as one vector reach the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flatcast.session import shared_folder

# Vectors that are held as one matrix.
BLOCK_ROWS = 4096
# Vectors for each task of a pass; there are many passes, so tasks should be few and not tiny.
TASK_ROWS = 16_384
# Directions shorter than this share of the longest are rounding errors.
NEGLIGIBLE = 1e-11
SEED = 7


def rounded(vector: Column, scale: int = 256) -> Column:
    """Each entry times `scale`, rounded down to a whole number."""
    return F.transform(vector, lambda c: F.floor(c.cast("double") * scale))


def _is_whole(vector: Column) -> Column:
    """Whether a vector is there and holds only finite numbers."""
    return vector.isNotNull() & F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))


def _blocks(vectors: DataFrame) -> DataFrame:
    """Vectors of whole numbers gathered into matrices, as bytes."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), BLOCK_ROWS):
                rows = batch.slice(start, BLOCK_ROWS)["x"].flatten().to_numpy()
                yield pa.RecordBatch.from_pydict({"rows": [rows.astype(np.int64).tobytes()]})

    return vectors.select("x").mapInArrow(gather, "rows binary")


def _total(blocks: DataFrame, width: int, of_block: Callable[[np.ndarray], np.ndarray], kind: str = "double") -> np.ndarray:
    """The sum over all blocks of what `of_block` makes of each, a vector of numbers."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for rows in batch["rows"]:
                part = of_block(np.frombuffer(rows.as_buffer(), np.int64).reshape(-1, width))
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_pydict({"place": np.arange(len(total)), "value": total})

    sums = blocks.mapInArrow(add, f"place long, value {kind}").groupBy("place").agg(F.sum("value").alias("value"))
    return np.array([row["value"] for row in sorted(sums.collect())])


def singular_vectors(blocks: DataFrame, mean: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Singular values, falling, and right singular vectors (as columns) of all rows less their mean.

    There are as many steps, each one pass over the rows, as a vector has entries.
    With fewer, equal or close singular values could be missed.
    """
    width = len(mean)
    random = np.random.default_rng(SEED)

    def products(w: np.ndarray) -> tuple[float, np.ndarray]:
        """The length of X w, and X'X w."""

        def of_block(rows: np.ndarray) -> np.ndarray:
            centred = rows - mean
            along = centred @ w
            return np.append(along @ centred, along @ along)

        sums = _total(blocks, width, of_block)
        return float(np.sqrt(sums[-1])), sums[:-1]

    def orthogonal(vector: np.ndarray, others: np.ndarray) -> np.ndarray:
        for _ in range(2):  # the second time takes out what rounding left
            vector = vector - others.T @ (others @ vector)
        return vector

    right = np.zeros((width, width))  # directions v in rows
    short = np.zeros((width, width))  # for each direction u = X w, its w
    image = np.zeros((width, width))  # and X'u
    diagonal, above = np.zeros(width), np.zeros(width)
    start = random.normal(size=width)
    right[0] = start / np.linalg.norm(start)
    for k in range(width):
        w = right[k] - (above[k - 1] * short[k - 1] if k else 0)
        for _ in range(2):
            w = w - short[:k].T @ (image[:k] @ w)
        length, back = products(w)
        rest = np.zeros(width)
        if length > NEGLIGIBLE * max(diagonal.max(), above.max(), length * (k == 0)):
            diagonal[k], short[k], image[k] = length, w / length, back / length
            rest = orthogonal(image[k] - length * right[k], right[: k + 1])
        if k + 1 == width:
            break
        size = np.linalg.norm(rest)
        if size > NEGLIGIBLE * diagonal.max():
            above[k] = size
        else:  # all that the directions so far lead to is found; go on with a new one
            rest = orthogonal(random.normal(size=width), right[: k + 1])
            size = np.linalg.norm(rest)
        right[k + 1] = orthogonal(rest / size, right[: k + 1])
        right[k + 1] /= np.linalg.norm(right[k + 1])
    _, values, turned = np.linalg.svd(np.diag(diagonal) + np.diag(above[:-1], 1))
    return values, right.T @ turned.T


def whiten(rows: DataFrame, components: int = 4, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Each vector's place along the main components, in units of their deviation.

    Components are fitted on the distinct vectors, in whole 256ths.  A row comes
    back once for each component: `component` from 1, `n` (distinct vectors),
    `deviation` (the exact squared distance from the mean, times n squared; null
    beyond 64 bits), `whitened`, `explained` (the component's share of the
    variance) and `identity_error` (how far the covariance of `whitened` is from
    the identity at most).

    Rows whose vector is null or holds a null or non-finite entry are left out,
    and so are vectors of another length than most.  Repeated rows and rows
    without an id come back each.  Components without variance are left out, so
    there are fewer than asked for when the vectors vary in fewer directions, and
    no rows when all vectors are equal.  Other columns play no part.
    """
    spark = rows.sparkSession
    schema = (
        f"{id_col} {rows.schema[id_col].dataType.simpleString()}, component int, n long, deviation long, "
        "whitened double, explained double, identity_error double"
    )
    kept = rows.where(_is_whole(F.col(vector_col))).select(F.col(id_col), rounded(F.col(vector_col)).alias("x"))
    widths = kept.groupBy(F.size("x").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    if widths is None or not widths["width"]:
        return spark.createDataFrame([], schema)
    width = widths["width"]
    kept = kept.where(F.size("x") == width)
    shared_folder(spark)
    blocks = _blocks(kept.select("x").distinct()).checkpoint()
    held = blocks.agg(F.sum(F.length("rows"))).first()[0] // (8 * width)
    blocks = blocks.coalesce(held // TASK_ROWS + 1).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        *sums, n = _total(blocks, width, lambda x: np.append(x.sum(0), len(x)), "long").tolist()
        mean = np.array([s / n for s in sums])
        values, vectors = singular_vectors(blocks, mean)
        found = int(np.sum(values[:components] > NEGLIGIBLE * max(values[0], 1)))
        if not found:
            return spark.createDataFrame([], schema)
        variance = values**2 / n
        axes = vectors[:, :found] / np.sqrt(variance[:found])
        covariance = _total(blocks, width, lambda x: (((x - mean) @ axes).T @ ((x - mean) @ axes)).ravel()) / n
        error = float(np.abs(covariance - np.eye(found).ravel()).max())
    finally:
        blocks.unpersist()
    explained = variance[:found] / variance.sum()
    totals = np.array(sums)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch["x"].flatten().to_numpy().reshape(-1, width)
            apart = n * x - totals
            fits = (apart.astype(float) ** 2).sum(1) < 2.0**63
            repeat = np.repeat(np.arange(len(x)), found)
            columns = {
                id_col: batch[id_col].take(pa.array(repeat)),
                "component": np.tile(np.arange(1, found + 1, dtype=np.int32), len(x)),
                "n": np.full(len(repeat), n),
                "deviation": pa.array((apart**2).sum(1)[repeat], mask=~fits[repeat]),
                "whitened": ((x - mean) @ axes).ravel(),
                "explained": np.tile(explained, len(x)),
                "identity_error": np.full(len(repeat), error),
            }
            yield pa.RecordBatch.from_pydict(columns)

    return kept.mapInArrow(place, schema)
