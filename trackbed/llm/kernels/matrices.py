"""Per-partition kernels for products with a tall matrix stored as row blocks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

BLOCK_ENTRIES = 1 << 18


def to_dense_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Stack vectors as the rows of a dense matrix, zero-padding or truncating each to ``width``."""
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), max(width, lengths.max(initial=0))))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix[:, :width]


def pack_rows(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Serialize the ``vector`` column into binary blocks to avoid per-element conversion when passing them to Python."""
    rows_per_block = max(1, BLOCK_ENTRIES // width)
    for batch in batches:
        for start in range(0, len(batch), rows_per_block):
            yield pa.record_batch(
                {
                    "block": [
                        to_dense_matrix(
                            batch["vector"].slice(start, rows_per_block), width
                        ).tobytes()
                    ]
                }
            )


def add_up(
    batches: Iterator[pa.RecordBatch],
    term: Callable[[np.ndarray], np.ndarray],
    centre: np.ndarray,
) -> Iterator[pa.RecordBatch]:
    """Apply ``term`` to each centred block and yield the element-wise sum as ``at, value`` rows."""
    total = None
    for batch in batches:
        for block in batch["block"]:
            block_result = term(
                np.frombuffer(block.as_buffer()).reshape(-1, len(centre)) - centre
            )
            total = block_result if total is None else total + block_result
    if total is not None:
        yield pa.record_batch({"at": np.arange(len(total)), "value": total})


def moments(rows: np.ndarray) -> np.ndarray:
    """Return the column sums followed by the total sum of squares."""
    return np.append(rows.sum(0), np.square(rows).sum())


def there_and_back(rows: np.ndarray, v: np.ndarray) -> np.ndarray:
    """Return the Gram matrix-vector product X^T X v followed by the squared norm of X v, where X is ``rows``."""
    u = rows @ v
    return np.append(u @ rows, u @ u)


def outer_products(rows: np.ndarray) -> np.ndarray:
    return (rows.T @ rows).ravel()


def make_projector(centre: np.ndarray, axes: np.ndarray) -> Callable:
    """Return a function that centres vectors and projects them onto ``axes``."""

    def project(vectors):
        projections = np.einsum(
            "ij,kj->ik", to_dense_matrix(vectors, len(centre)) - centre, axes
        )
        return pa.ListArray.from_arrays(
            len(axes) * np.arange(len(vectors) + 1, dtype=np.int32), projections.ravel()
        )

    return project
