"""Pack many small records into one Spark row to reduce shuffle overhead.

One row per text position would cost tens of bytes and a microsecond in every shuffle. Instead, all records that a task
sends to one destination (route) are serialized into a single binary value (parcel), using as few bytes per field as
possible.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod

from tickerloom.llm.batches import (
    LOW_BYTE_MASKS,
    binary_array,
    uint64_windows,
    lengths_to_offsets,
    run_offsets,
    text_bytes,
)


def byte_width(max_value: int) -> int:
    """Return the number of bytes needed to store integers from 0 to ``max_value``."""
    return max(1, (max_value.bit_length() + 7) // 8)


def parcel_sort_order(routes: np.ndarray) -> np.ndarray:
    """Return the indices that stably sort records by route, which is the order they are packed in."""
    return np.argsort(
        routes.astype(np.min_scalar_type(routes.max(initial=0))), kind="stable"
    )


def pack_records(
    fields: Sequence[np.ndarray], widths: Sequence[int], offsets: np.ndarray
) -> pa.Array:
    """Pack the records between consecutive offsets into one parcel each, keeping each field's low ``width`` bytes."""
    columns = [
        field.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width]
        for field, width in zip(fields, widths)
    ]
    return binary_array(np.hstack(columns).ravel(), offsets * sum(widths))


def pack_by_route(
    fields: Sequence[np.ndarray], widths: Sequence[int], routes: np.ndarray
) -> tuple[np.ndarray, pa.Array]:
    """Group records by route, and return the distinct routes and one parcel per route."""
    order = parcel_sort_order(routes)
    offsets = run_offsets(routes[order])
    return routes[order[offsets[:-1]]].astype(np.int64), pack_records(
        [field[order] for field in fields], widths, offsets
    )


def unpack_records(
    parcels: pa.ChunkedArray, widths: Sequence[int]
) -> tuple[list[np.ndarray], np.ndarray]:
    """Unpack parcels into one unsigned integer array per field, and return those with the parcels' record offsets."""
    data, offsets = text_bytes(parcels)
    windows = uint64_windows(data)
    record_size = sum(widths)
    fields = [
        windows[start::record_size] & LOW_BYTE_MASKS[width]
        for start, width in zip(lengths_to_offsets(widths), widths)
    ]
    return fields, offsets // record_size


def apply_per_bucket(
    df: DataFrame, num_buckets: int, func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Apply ``func`` to the rows of each ``bucket``. Buckets are evenly sized, so each gets its own task."""
    partitioned = df.withColumn(
        "task", pmod("bucket", lit(num_buckets)).cast("int")
    ).repartitionById(num_buckets, "task")
    return partitioned.groupBy("task", "bucket").applyInArrow(
        lambda table: func(table.drop_columns("task")), schema
    )
