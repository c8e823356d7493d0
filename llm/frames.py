"""Small helpers the operators share: reliable cuts of lineage and streams of key groups."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, StructField, StructType

from llm.textarrays import squeezed
from reachlens.session import state_root


def settled(rows: DataFrame) -> DataFrame:
    """The rows, computed once and written to the shared checkpoint folder.

    Later jobs read the written copy, so they neither repeat the work nor lose it with an executor.
    """
    state_root(rows.sparkSession)
    return rows.checkpoint()


def stored(rows: DataFrame) -> DataFrame:
    """The rows, written once as compressed Parquet in the shared checkpoint folder and read back.

    Takes less room than `settled` and gives later plans the true size of the rows.
    """
    path = f"{state_root(rows.sparkSession)}/rows-{uuid.uuid4().hex}"
    rows.write.option("compression", "zstd").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def with_squeezed_text(rows: DataFrame, text_col: str) -> DataFrame:
    """The rows with their texts compressed, so that a join moves fewer bytes."""
    place = rows.columns.index(text_col)
    schema = StructType([StructField(f.name, BinaryType()) if f.name == text_col else f for f in rows.schema.fields])
    names = schema.names

    def squeeze(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = batch.columns
            columns[place] = squeezed(columns[place])
            yield pa.RecordBatch.from_arrays(columns, names)

    return rows.mapInArrow(squeeze, schema)


def key_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Tables of whole groups from batches sorted by `key`; only the open last group is held back."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        if held and held[0].column(key)[-1].as_py() != keys[0]:
            yield pa.Table.from_batches(held)
            held = []
        cut = int(np.flatnonzero(keys == keys[-1])[0])
        if cut:
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held = []
        held.append(batch.slice(cut))
    if held:
        yield pa.Table.from_batches(held)
