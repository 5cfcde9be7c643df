"""Arrow batches of text, in blocks that keep a task's memory bounded."""

from __future__ import annotations

import gc
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1_000_000


def text_blocks(batch: pa.RecordBatch, column: str = "text", block_bytes: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of ``batch`` holding about ``block_bytes`` of text each.

    A text longer than that stands alone; rows keep their order.
    """
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_pylist()
    first = total = 0
    for row, size in enumerate(sizes):
        if total and total + size > block_bytes:
            yield batch.slice(first, row - first)
            first, total = row, 0
        total += size
    if first < batch.num_rows:
        yield batch.slice(first)



def release(*caches) -> None:
    """Give memory back at the end of a task.

    Spark keeps idle Python workers, which would otherwise hold models and tables
    (``lru_cache`` functions) through later stages that need none.
    """
    for cache in caches:
        cache.cache_clear()
    gc.collect()
    pa.default_memory_pool().release_unused()
