"""Helpers for running NumPy and Arrow code inside Spark tasks on size-bounded chunks of the input."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import StructType

import rosterflow
from rosterflow.storage.files import HadoopPath
from rosterflow.storage.scratch import application_folder

CHUNK_BYTES = 1 << 20

_shipped_app_ids: set[str] = set()


def ship_library(spark: SparkSession) -> None:
    """Ship the library to the executors, once per application, so it does not have to be installed on them."""
    sc = spark.sparkContext
    if sc.applicationId in _shipped_app_ids:
        return
    package_path = Path(rosterflow.__file__).parent
    # If the package is not a directory, it was imported from an archive that spark-submit has already distributed.
    if package_path.is_dir():
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for module_path in package_path.rglob("*.py"):
                archive.writestr(
                    module_path.relative_to(package_path.parent).as_posix(),
                    module_path.read_bytes(),
                )
        staging_dir = HadoopPath(spark, application_folder(spark)).new_folder("library")
        zip_path = staging_dir / f"{staging_dir.name}.zip"
        zip_path.create_file(buffer.getvalue())
        sc.addPyFile(zip_path.path)
    _shipped_app_ids.add(sc.applicationId)


def slices_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices whose total size is at most `limit`. An oversized item gets its own slice."""
    end_offsets = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(end_offsets):
        stop = max(
            start + 1,
            int(
                np.searchsorted(
                    end_offsets, end_offsets[start] - sizes[start] + limit, "right"
                )
            ),
        )
        yield slice(start, stop)
        start = stop


def _slices_by_bytes(values: pa.Array) -> Iterator[slice]:
    """Return slices that split a string, binary or numeric list array into chunks of about `CHUNK_BYTES`."""
    if pa.types.is_list(values.type):
        lengths = values.value_lengths()
        byte_width = values.type.value_type.byte_width
    else:
        lengths, byte_width = pc.binary_length(values), 1
    return slices_by_size(
        lengths.fill_null(0).to_numpy() + 1, CHUNK_BYTES // byte_width
    )


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    """Split record batches so that each holds about `CHUNK_BYTES` of the given string or binary column."""
    for batch in batches:
        yield from (batch[chunk] for chunk in _slices_by_bytes(batch[column]))


def make_chunked_udf(
    spark: SparkSession, func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls `func` on chunks holding about `CHUNK_BYTES` of the first input column."""

    def apply_in_chunks(*columns: pa.Array) -> pa.Array:
        chunks = list(_slices_by_bytes(columns[0])) or [slice(0)]
        return pa.concat_arrays(
            [func(*(column[chunk] for column in columns)) for chunk in chunks]
        )

    ship_library(spark)
    return arrow_udf(apply_in_chunks, return_type)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    ship_library(df.sparkSession)
    return df.mapInArrow(func, schema)
