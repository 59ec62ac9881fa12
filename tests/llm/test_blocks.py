"""Run the key aggregation steps without Spark, so that buckets can exceed a task's buffer size."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from parcelhouse.llm import blocks
from parcelhouse.llm.blocks import KeyValueBatch, KeyAggregator


def entries_of(rows) -> KeyValueBatch:
    return KeyValueBatch(
        [rows["left"].to_numpy(), rows["right"].to_numpy()], rows["value"].to_numpy()
    )


@pytest.mark.parametrize("combine", [np.add, np.minimum])
@pytest.mark.parametrize("gathered_bytes", [1, 3_000, 1 << 20])
def test_each_entry_resolves_to_its_key_aggregate(monkeypatch, combine, gathered_bytes):
    monkeypatch.setattr(blocks, "_GATHERED_BYTES", gathered_bytes)
    left, right, value = np.random.default_rng(0).zipf(1.5, (3, 1000)) % 50 - 5
    rows = pa.table(
        {"block": np.arange(1000) // 70, "left": left, "right": right, "value": value}
    )
    aggregator = KeyAggregator(combine, key_columns=2)

    requests = pa.Table.from_batches(
        aggregator._requests(entries_of, 3, range(3), rows.to_batches(max_chunksize=50))
    )
    passes = [
        requests.append_column(
            "reading", [2 * requests["bucket"].to_numpy() + pass_index]
        )
        for pass_index in (0, 1)
    ]
    sorted_batches = (
        pa.concat_tables(passes).sort_by("reading").to_batches(max_chunksize=2)
    )
    replies = pa.Table.from_batches(aggregator._replies(sorted_batches))

    for block in range(15):
        entries = entries_of(rows.filter(pc.field("block") == block))
        aggregates = aggregator.resolve(
            entries, replies.filter(pc.field("block") == block)
        )
        grouped_values = [
            value[(left == left_key) & (right == right_key)]
            for left_key, right_key in zip(*entries.keys)
        ]
        assert list(aggregates.values) == [
            combine.reduce(values) for values in grouped_values
        ]
        assert list(aggregates.repeated) == [
            len(values) > 1 for values in grouped_values
        ]
