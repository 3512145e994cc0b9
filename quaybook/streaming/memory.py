"""Per-key streaming state, kept in Spark's state store so that batches do not have to rescan history."""

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

# A Python call costs as much as processing a thousand rows, so keys are hashed into this many state buckets, each
# holding any number of keys. The value is part of the checkpoint layout and must not change for an existing stream.
STATE_GROUPS = 1024


def get_prior_state(df: DataFrame, retain_fn: Callable[..., np.ndarray]) -> DataFrame:
    """Return the rows retained from earlier batches for each key in the current batch.

    Rows are also reduced map-side, so a hot key shuffles only a few rows per Arrow batch.

    Args:
        df: a streaming DataFrame with a string key followed by integer columns, all non-null.
        retain_fn: takes distinct rows in ascending order, as one array per column with the key dictionary-encoded, and
            returns a mask selecting a bounded number per key. Applying it to parts of the input first must not change
            the result. It must be a nested function so that it is serialised by value to the executors.
    """
    key, *value_columns = df.columns
    df = df.select(key, *[F.col(name).cast("bigint") for name in value_columns])
    ddl = ", ".join([f"{key} string", *[f"{name} bigint" for name in value_columns]])
    schema = pa.schema(
        [(key, pa.string()), *[(name, pa.int64()) for name in value_columns]]
    )

    def reduce_rows(*tables: pa.Table) -> pa.Table:
        rows = pa.concat_tables(tables)
        key_ids = rows[key].combine_chunks().dictionary_encode().indices
        values = np.array(
            [column.to_numpy() for column in (key_ids, *rows.columns[1:])]
        )
        order = np.lexsort(values[::-1])
        values = values.take(order, axis=1)
        is_distinct = np.append(True, np.diff(values).any(axis=0))
        return rows.take(
            order[is_distinct][retain_fn(*values.compress(is_distinct, axis=1))]
        )

    def reduce_map_side(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            yield from reduce_rows(pa.table(batch.columns, schema=schema)).cast(
                batch.schema
            ).to_batches()

    def update_state(
        group_key: tuple, batches: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        tables = (
            pa.table([batch[name].to_numpy() for name in schema.names], schema=schema)
            for batch in batches
        )
        new_rows = pa.concat_tables([next(tables), *map(reduce_rows, tables)])
        if state.exists:
            state_rows = pa.ipc.open_stream(state.get[0]).read_all()
            in_batch = pc.is_in(state_rows[key], new_rows[key])
            prior_rows = state_rows.filter(in_batch)
            retained = pa.concat_tables(
                [
                    state_rows.filter(pc.invert(in_batch)),
                    reduce_rows(prior_rows, new_rows),
                ]
            )
            if len(prior_rows):
                yield pd.DataFrame(
                    {name: prior_rows[name].to_numpy() for name in schema.names}
                )
        else:
            retained = reduce_rows(new_rows)
        buffer = pa.BufferOutputStream()
        with pa.ipc.new_stream(buffer, schema) as writer:
            writer.write_table(retained.combine_chunks())
        state.update((buffer.getvalue().to_pybytes(),))

    bucketed = df.mapInArrow(reduce_map_side, ddl).withColumn(
        "_group", F.pmod(F.xxhash64(key), F.lit(STATE_GROUPS))
    )
    return bucketed.groupBy("_group").applyInPandasWithState(
        update_state, ddl, "facts binary", "update", GroupStateTimeout.NoTimeout
    )
