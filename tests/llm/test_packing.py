import os
from collections import Counter, defaultdict
from itertools import accumulate, combinations, pairwise
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from parcelhouse.llm.arrays import TextBuffer
from parcelhouse.llm.bin_slack import solve_subset_sum, plan_bins
from parcelhouse.llm.packing import assemble_sequences, pack_documents
from parcelhouse.llm.queries import default_tokenizer
from parcelhouse.llm.tokens import Encoder
from tests.llm.support import assert_rows_equal, add_conflicting_columns

no_deadline = settings(deadline=None, database=None)


def unpack_token_ids(token_ids: bytes) -> list[int]:
    return np.frombuffer(token_ids, "<u4").tolist()


@no_deadline
@given(st.lists(st.integers(1, 40), max_size=9), st.integers(0, 80))
def test_subset_sum_solution_is_optimal(lengths, capacity):
    solution = solve_subset_sum(Counter(lengths), capacity)
    sums = (
        sum(subset)
        for count in range(len(lengths) + 1)
        for subset in combinations(lengths, count)
    )
    assert Counter(solution) <= Counter(lengths) and sum(solution) == max(
        total for total in sums if total <= capacity
    )


def test_bin_plan_fills_bins_at_scale_where_first_fit_would_not():
    histogram = {5: 10**12, 4: 10**12, 3: 3 * 10**12, 2: 10**12}
    patterns = plan_bins(histogram, 10)
    assert {sum(lengths) for lengths, _ in patterns} == {10}
    assert {
        size: sum(lengths.count(size) * bins for lengths, bins in patterns)
        for size in histogram
    } == histogram


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_per_word_encoding_matches_full_text_encoding(name):
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")
    parts = [
        *"aZéàíß×1'.,$ \n\t\r\u00a0\u2003😀",
        "  ",
        "'s",
        "'ll",
        "the",
        "<|endoftext|>",
    ]
    rng = Random(0)
    encoder = Encoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    for _ in range(2):
        texts = ["".join(rng.choices(parts, k=rng.randint(0, 12))) for _ in range(2000)]
        ids, bounds = encoder.encode(TextBuffer.of(pa.array(texts)))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [ids[start:end].tolist() for start, end in pairwise(bounds)] == expected


def test_chunks_reconstruct_documents_and_fill_sequences(
    documents, corpus, no_broadcast
):
    capacity = 128
    tokenizer = Tokenizer.from_file(default_tokenizer())
    expected = []
    rows = [
        *corpus,
        *((700 + delta, " a" * (capacity + delta)) for delta in (-2, -1, 0)),
    ]
    for row_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        chunk_bounds = pairwise(
            [0, *range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)]
        )
        expected += [
            (row_id, chunk, start, end - start, ids[start:end])
            for chunk, (start, end) in enumerate(chunk_bounds)
        ]
    packed_df = pack_documents(
        add_conflicting_columns(documents(rows), "length"),
        default_tokenizer(),
        capacity,
    )
    chunks = packed_df.orderBy("offset").collect()
    assert_rows_equal(
        [(*chunk[:4], unpack_token_ids(chunk.token_ids)) for chunk in chunks], expected
    )

    chunks_by_sequence = defaultdict(list)
    for chunk in chunks:
        chunks_by_sequence[chunk.sequence_id].append(chunk)
    sequences = assemble_sequences(packed_df).collect()
    for row_id, lengths, token_ids in sequences:
        assert [chunk.offset for chunk in chunks_by_sequence[row_id]] == [
            0,
            *accumulate(lengths[:-1]),
        ]
        assert (
            token_ids
            == b"".join(chunk.token_ids for chunk in chunks_by_sequence[row_id])
            and sum(lengths) <= capacity
        )
    patterns = plan_bins(Counter(chunk.length for chunk in chunks), capacity)
    assert len(sequences) == sum(pattern.bins for pattern in patterns)


def test_empty_table(documents):
    assert pack_documents(documents([]), default_tokenizer()).isEmpty()
