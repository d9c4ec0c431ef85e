"""Extension points for user logic: row maps, flat maps, window folds, keyed processors with
state and timers, and partition sinks.

All of them hand Python Arrow batches, never single rows across the JVM boundary. Window folds
hold one group's accumulator at a time: input is hash-partitioned by key and window and sorted
within partitions, and each task streams through its rows batch by batch.
"""

from __future__ import annotations

from collections import namedtuple
from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.streaming import StatefulProcessor
from pyspark.sql.types import StructType

from riverkit.operators.windows import micros


def map_rows(df: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame], schema: StructType | str) -> DataFrame:
    """One row out per row in: ``fn`` maps a pandas batch to a batch of the same length."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = fn(pdf)
            if len(out) != len(pdf):
                raise ValueError("map_rows: the function must return one row per input row")
            yield out

    return df.mapInPandas(run, schema)


def flat_map_rows(
    df: DataFrame,
    fn: Callable[[pd.DataFrame], pd.DataFrame],
    schema: StructType | str,
    tag: Callable[[pd.DataFrame], pd.Series] | None = None,
) -> DataFrame:
    """Any number of rows out per row in. With ``tag``, a ``tag`` column is computed on the
    output for routing with :func:`riverkit.operators.routing.select_tags`."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = fn(pdf)
            if tag is not None:
                out = out.assign(tag=tag(out))
            if len(out):
                yield out

    return df.mapInPandas(run, schema)


def _window_starts(time_us: F.Column, size_us: int, slide_us: int, offset_us: int) -> F.Column:
    count = -(-size_us // slide_us)
    first = time_us - F.pmod(time_us - F.lit(offset_us), F.lit(slide_us))
    return F.filter(
        F.transform(F.sequence(F.lit(0), F.lit(count - 1)), lambda k: first - k * F.lit(slide_us)),
        lambda s: s + F.lit(size_us) > time_us,
    )


def reduce_window(
    df: DataFrame,
    keys: list[str],
    time: F.Column,
    value: str,
    fn: Callable[[Any, Any], Any] | np.ufunc,
    size: float,
    slide: float | None = None,
    offset: float = 0,
    order: str = "seq",
    value_type: str = "double",
) -> DataFrame:
    """Fold each key's window in arrival order with a two-argument ``fn``:
    ``(*keys, window_start, window_end, value)``.

    Rows are assigned to their windows, hash-partitioned by (keys, window) and sorted by
    ``order`` within partitions; each task streams its rows and holds one accumulator at a
    time. A NumPy ufunc (``np.minimum``, ``np.add``...) folds whole batches at once.
    """
    size_us = micros(size)
    slide_us = size_us if slide is None else micros(slide)
    exploded = df.select(
        *keys, order, F.col(value).alias("__value"),
        F.explode(_window_starts(F.unix_micros(time), size_us, slide_us, micros(offset) % slide_us)).alias("__ws"),
    )
    arranged = exploded.repartition(*keys, "__ws").sortWithinPartitions(*keys, "__ws", order)
    group_cols = [*keys, "__ws"]
    out_schema = ", ".join(
        [f"`{k}` {t}" for k, t in exploded.select(*keys).dtypes] + ["__ws bigint", f"__value {value_type}"]
    )

    def fold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, acc = None, None
        for pdf in batches:
            if pdf.empty:
                continue
            rows = []
            gkeys = list(zip(*[pdf[c].tolist() for c in group_cols]))
            values = pdf["__value"].to_numpy()
            if isinstance(fn, np.ufunc):
                starts = [0] + [i for i in range(1, len(gkeys)) if gkeys[i] != gkeys[i - 1]]
                if gkeys[0] == current:
                    # The rows so far come first, so the fold doesn't depend on where batches end.
                    values = np.concatenate(([acc], values))
                    starts = [0] + [s + 1 for s in starts[1:]]
                    gkeys = [current, *gkeys]
                    current = None
                partial = fn.reduceat(values, starts)
                for j, s in enumerate(starts):
                    if current is not None:
                        rows.append((*current, acc))
                    current, acc = gkeys[s], partial[j]
            else:
                for g, v in zip(gkeys, values.tolist()):
                    if g == current:
                        acc = fn(acc, v)
                    else:
                        if current is not None:
                            rows.append((*current, acc))
                        current, acc = g, v
            if rows:
                yield pd.DataFrame(rows, columns=[*group_cols, "__value"])
        if current is not None:
            yield pd.DataFrame([(*current, acc)], columns=[*group_cols, "__value"])

    folded = arranged.mapInPandas(fold, out_schema)
    return folded.select(
        *keys,
        F.timestamp_micros("__ws").alias("window_start"),
        F.timestamp_micros(F.col("__ws") + F.lit(size_us)).alias("window_end"),
        F.col("__value").alias(value),
    )


def process_keyed(
    stream: DataFrame, keys: list[str], processor: StatefulProcessor, schema: StructType | str,
    time_mode: str = "None", output_mode: str = "Append",
) -> DataFrame:
    """Run user logic per key of a stream: a Spark ``StatefulProcessor`` with its own state and, with
    ``time_mode`` "ProcessingTime" or "EventTime", timers. It sees a key's rows of a micro-batch in
    no given order, and one task handles them all."""
    return stream.groupBy(*keys).transformWithStateInPandas(
        statefulProcessor=processor, outputStructType=schema, outputMode=output_mode, timeMode=time_mode
    )


def fold_records(
    df: DataFrame, keys: list[str], time: F.Column, fn: Callable[[Any, Any], Any], size: float,
    slide: float | None = None, offset: float = 0, order: str = "seq",
) -> DataFrame:
    """Fold the whole rows of each key's window in arrival order: ``(*keys, window_start, window_end, *rest)``.

    ``fn`` takes two records, named tuples of all columns but the keys, and returns one, such as
    ``lambda a, b: a._replace(temperature=max(a.temperature, b.temperature))``. A window of one row
    keeps it. Like :func:`reduce_window`, each task streams sorted rows and holds one record.
    """
    size_us = micros(size)
    slide_us = size_us if slide is None else micros(slide)
    rest = [x for x in df.columns if x not in keys]
    starts = _window_starts(F.unix_micros(time), size_us, slide_us, micros(offset) % slide_us)
    rows = df.select(*keys, F.explode(starts).alias("__ws"), *rest)
    group = [*keys, "__ws"]

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        Record = namedtuple("Record", rest)
        current = record = schema = None
        for batch in batches:
            schema = batch.schema
            columns = [x.to_pylist() for x in batch.columns]
            done = []
            for key, row in zip(zip(*columns[:len(group)]), map(Record._make, zip(*columns[len(group):]))):
                if key == current:
                    record = fn(record, row)
                else:
                    if current is not None:
                        done.append((*current, *record))
                    current, record = key, row
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*done), schema)], schema=schema)
        if current is not None:
            yield pa.RecordBatch.from_arrays([pa.array([x], f.type) for x, f in zip((*current, *record), schema)], schema=schema)

    folded = rows.repartition(*group).sortWithinPartitions(*group, order).mapInArrow(fold, rows.schema)
    return folded.select(
        *keys, F.timestamp_micros("__ws").alias("window_start"),
        F.timestamp_micros(F.col("__ws") + F.lit(size_us)).alias("window_end"), *rest,
    )


class PartitionSink:
    """A user sink with Spark's foreach-writer lifecycle: ``open`` once per partition and
    epoch (return False to skip it), ``process`` per row, ``close`` with the error if any."""

    def open(self, partition_id: int, epoch_id: int) -> bool:
        return True

    def process(self, row) -> None:
        raise NotImplementedError

    def close(self, error: BaseException | None) -> None:
        return None


def write_partitions(df: DataFrame, sink: Callable[[], PartitionSink], epoch_id: int = 0):
    """Deliver every row through ``sink``; on a stream, returns the configured writer."""
    if df.isStreaming:
        return df.writeStream.foreach(sink())

    def deliver(rows) -> None:
        ctx = TaskContext.get()
        w = sink()
        if not w.open(ctx.partitionId(), epoch_id):
            return
        error = None
        try:
            for row in rows:
                w.process(row)
        except BaseException as exc:
            error = exc
            raise
        finally:
            w.close(error)

    df.foreachPartition(deliver)
    return None


class JsonLinesSink(PartitionSink):
    """Writes each partition's rows as one JSON-lines file in ``folder``, a path or an address that
    every executor reaches; the file is named by
    partition and epoch, so a replayed partition overwrites its own file instead of
    duplicating it."""

    def __init__(self, folder: str):
        self.folder = folder
        self.handle = None
        self.path = None

    def open(self, partition_id: int, epoch_id: int) -> bool:
        from pyarrow.fs import FileSystem

        self.files, folder = FileSystem.from_uri(self.folder)
        self.files.create_dir(folder)
        self.path = f"{folder}/part-{epoch_id:06d}-{partition_id:06d}.json"
        self.handle = self.files.open_output_stream(self.path + ".inprogress")
        return True

    def process(self, row) -> None:
        import json

        self.handle.write((json.dumps(row.asDict(), ensure_ascii=False, default=str) + "\n").encode())

    def close(self, error: BaseException | None) -> None:
        if self.handle is not None:
            self.handle.close()
            if error is None:
                self.files.move(self.path + ".inprogress", self.path)
