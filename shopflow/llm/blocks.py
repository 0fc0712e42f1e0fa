"""Compare rows that share a key, in blocks of bounded size.

A key that very many rows share would otherwise be one task's work.  Its rows are dealt
into blocks, every pair of blocks becomes a group of its own, and each group holds at most
two blocks of rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_ROWS = 1024


def paired_blocks(rows: DataFrame, key: str, n: str, row_id: str, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Replace ``key`` and ``n`` (rows with that key) by ``group``: one per pair of blocks.

    Adds ``block``: any two rows of a key meet in at least one group, and rows of different
    blocks in exactly one.  Rows of one block meet again in each of that block's groups;
    ``home`` marks the one in which they are to be compared.
    """
    blocks = F.ceil(F.col(n) / block_rows).cast("int")
    own = F.pmod(F.xxhash64(row_id, F.lit(7)), blocks).cast("int")
    dealt = rows.withColumn("_blocks", blocks).withColumn("block", own).withColumn("_with", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
    group = F.xxhash64(key, F.least("block", "_with"), F.greatest("block", "_with"))
    # The pair (block, block) holds one block only, so it is where that block is compared.
    return dealt.select(group.alias("group"), (F.col("block") == F.col("_with")).alias("home"), "block", *[c for c in rows.columns if c not in (key, n)])


def map_groups(rows: DataFrame, compare: Callable[[pa.Table], dict[str, list] | None], schema: pa.Schema, ddl: str) -> DataFrame:
    """Apply ``compare`` to the rows of each ``group``; results are gathered into batches.

    Groups are streamed from sorted partitions, which suits very many small ones.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out: list[pa.RecordBatch] = []
        size = 0
        for table in _whole_groups(batches):
            keys = table["group"].to_numpy()
            cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
            for start, end in zip(cuts, cuts[1:]):
                found = compare(table.slice(start, end - start)) if end - start > 1 else None
                if found:
                    out.append(pa.RecordBatch.from_pydict(found, schema=schema))
                    size += out[-1].num_rows
                if size > 10_000:
                    yield from pa.Table.from_batches(out).combine_chunks().to_batches()
                    out, size = [], 0
        if out:
            yield from pa.Table.from_batches(out).combine_chunks().to_batches()

    return rows.repartition("group").sortWithinPartitions("group").mapInArrow(run, ddl)


def _whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Join batches up so that no group is split between two tables."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch["group"].to_numpy()
        last = int(np.searchsorted(keys, keys[-1]))
        if last or (held and held[-1]["group"][-1].as_py() != keys[0]):
            first = batch.slice(0, last) if last else None
            if held or first is not None:
                yield pa.Table.from_batches([*held, *([first] if first is not None else [])]).combine_chunks()
            held = []
        held.append(batch.slice(last))
    if held:
        yield pa.Table.from_batches(held).combine_chunks()
