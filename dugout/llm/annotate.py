"""Run a text function over a DataFrame in Arrow batches."""

from __future__ import annotations

import gc
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from dugout.session import ship_package

# Rows handled at once inside a task, so that a batch of long texts is never
# held a second time as Python objects.
ROWS_AT_ONCE = 512

_resident: dict = {}


def resident(make: Callable, *args):
    """What ``make(*args)`` gives, kept by the worker process for its next tasks.

    A worker keeps one such model at a time, so that those of successive
    operators don't add up in memory.
    """
    if (make, args) not in _resident:
        _resident.clear()
        # A model whose parts refer to it would otherwise stay until some later collection.
        gc.collect()
        _resident[make, args] = make(*args)
    return _resident[make, args]


TextFunction = Callable[[list], dict[str, list]]


def annotate(
    docs: DataFrame,
    text_col: str,
    keep: Sequence[str],
    fields: Sequence[T.StructField],
    make: Callable[[], TextFunction],
) -> DataFrame:
    """Add columns computed from whole texts, without moving any row.

    ``make`` runs once per task and returns the function that turns a list of
    texts (None for null) into one list per new field.  The result holds the
    ``keep`` columns and the new fields; a kept column that has a new field's
    name is left out.
    """
    ship_package(docs.sparkSession)
    new = {f.name for f in fields}
    kept = [c for c in keep if c not in new]
    source = docs.select(*kept, docs[text_col].alias("__text"))
    schema = T.StructType([*docs.select(*kept).schema.fields, *fields])
    types = {f.name: to_arrow_type(f.dataType) for f in fields}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        function = make()
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(start, ROWS_AT_ONCE)
                made = function(part.column(len(kept)).to_pylist())
                columns = [part.column(i) for i in range(len(kept))]
                columns += [pa.array(made[name], type=kind) for name, kind in types.items()]
                yield pa.RecordBatch.from_arrays(columns, names=[*kept, *types])

    return source.mapInArrow(run, schema)
