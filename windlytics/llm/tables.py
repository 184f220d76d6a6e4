"""Reading the corpus tables, keeping intermediate tables, and batch-wise column functions."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from windlytics.session import new_work_path
from windlytics.sinks.paths import total_bytes
from windlytics.sources.tables import table_path

# Rows of an Arrow batch that are worked on at once, which bounds the memory their values take.
SLICE_ROWS = 1024
# Stored bytes up to which a table may be broadcast to every executor.
MAX_BROADCAST_BYTES = 16 << 20


_held: dict[tuple, object] = {}


def hold(owner: str, make: Callable, *args):
    """``make(*args)``, made once in a Python worker and held until another ``owner`` needs something.

    Workers are used again by later steps, which would else carry the tables of all earlier ones.
    """
    key = (make, args)
    if (owner, *key) not in _held:
        for other in [k for k in _held if k[0] != owner]:
            del _held[other]
        _held[(owner, *key)] = make(*args)
    return _held[(owner, *key)]


def slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches in pieces of at most :data:`SLICE_ROWS` rows."""
    for batch in batches:
        yield from (batch.slice(at, SLICE_ROWS) for at in range(0, batch.num_rows, SLICE_ROWS))


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def stored(df: DataFrame, job: str) -> tuple[DataFrame, str]:
    """Write ``df`` under the shared folder and read it back; the table and its path.

    Later steps then read finished files: nothing upstream runs twice, and a lost executor
    costs only the tasks that were running on it.
    """
    spark = df.sparkSession
    path = new_work_path(spark, job)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path), path


def broadcast_if_small(df: DataFrame, path: str) -> DataFrame:
    """``df``, read from ``path``, marked for broadcast when its files are small enough.

    Beyond the bound the join stays a shuffle join, which adaptive execution splits on skew.
    """
    return F.broadcast(df) if total_bytes(df.sparkSession, path) <= MAX_BROADCAST_BYTES else df


def map_columns(df: DataFrame, compute: Callable[[pa.RecordBatch], list], new: str | StructType,
                drop: tuple[str, ...] = ()) -> DataFrame:
    """Append the columns that ``compute`` returns for each Arrow batch, in the order of ``new``.

    A computed column replaces an input column of the same name; columns in ``drop`` are read
    by ``compute`` but not returned.
    """
    fields = StructType.fromDDL(new) if isinstance(new, str) else new
    gone = {f.name for f in fields} | set(drop)
    kept = [f for f in df.schema if f.name not in gone]
    schema = StructType(kept + list(fields))
    names = [f.name for f in kept]
    arrow = to_arrow_schema(schema)
    types = [arrow.field(f.name).type for f in fields]

    def run(batches):
        for batch in slices(batches):
            made = [pa.array(c, type=t) if not isinstance(c, pa.Array) else c.cast(t)
                    for c, t in zip(compute(batch), types, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(n) for n in names] + made,
                                             names=names + [f.name for f in fields])
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(run, schema)
