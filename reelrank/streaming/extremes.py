"""A stateful operator that retains only the earliest and latest rows for each key."""

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout


def track_first_and_last_rows(
    df: DataFrame, key: str, n_first: int, n_last: int
) -> DataFrame:
    """Emit each key's first `n_first` and last `n_last` distinct rows whenever they change.

    `df` must be a stream of non-null integers. Rows are sorted by their non-key columns, each of
    which is returned as an array. Every batch is pruned the same way before the shuffle, which
    limits skew from hot keys.
    """
    value_columns = df.drop(key).columns
    state_schema = ", ".join(f"{name} array<bigint>" for name in value_columns)

    def prune_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sorted_batch = batch.drop_duplicates().sort_values(value_columns)
            grouped = sorted_batch.groupby(key)
            yield sorted_batch[
                (grouped.cumcount() < n_first)
                | (grouped.cumcount(ascending=False) < n_last)
            ]

    def update_state(
        keys: tuple[int], batches: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        current_rows = previous_rows = list(zip(*state.get)) if state.exists else []
        for batch in batches:
            current_rows = sorted(
                {*current_rows, *zip(*(batch[name].tolist() for name in value_columns))}
            )
            del current_rows[n_first : max(n_first, len(current_rows) - n_last)]
        if current_rows != previous_rows:
            state.update(tuple(map(list, zip(*current_rows))))
            yield pd.DataFrame([(*keys, *state.get)], columns=[key, *value_columns])

    grouped = df.mapInPandas(prune_batches, df.schema).groupBy(key)
    no_timeout = GroupStateTimeout.NoTimeout
    return grouped.applyInPandasWithState(
        update_state,
        f"{key} bigint, {state_schema}",
        state_schema,
        "update",
        no_timeout,
    )
