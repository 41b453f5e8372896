import math
import random
import zlib
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pytest
from tokenizers import Tokenizer

from opsloom.llm.packing import (
    DEFAULT_CAPACITY,
    DEFAULT_WEIGHTS,
    Resources,
    assemble_sequences,
    best_fit,
    chunk_documents,
    fill_plan,
    pack_chunks,
    plan_sequences,
)
from opsloom.llm.subwords import read_tokenizer
from opsloom.session import stage_to_parquet
from tests.llm.support import EDGE_CASE_ROWS, documents, sort_nulls_first
from tests.support import create_df, rows


def test_packed_sequences_preserve_document_token_ids(spark):
    tokenizer = Tokenizer.from_str(read_tokenizer())
    records = [*EDGE_CASE_ROWS, (1, "a " * 4095), (2, "a " * 4096)]
    expected = []
    for doc_id, text in records:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        chunk_starts = enumerate(range(0, len(token_ids), 4096))
        expected += [
            (doc_id, chunk_index, start, token_ids[start : start + 4096].tobytes())
            for chunk_index, start in chunk_starts
        ]

    packed_df = pack_chunks(chunk_documents(documents(spark, records)))
    assert rows(packed_df, "doc_id", "piece", "start", "ids") == sort_nulls_first(
        expected
    )
    sequences = dict(rows(assemble_sequences(packed_df), "sequence_id", "ids"))
    assert max(map(len, sequences.values())) == 4 * 4096
    for sequence_id, offset, length, token_ids in rows(
        packed_df, "sequence_id", "offset", "length", "ids"
    ):
        assert sequences[sequence_id][4 * offset : 4 * (offset + length)] == token_ids


@pytest.mark.parametrize("rule", ["norm", "dot"])
def test_packing_respects_all_capacities_with_contiguous_offsets(spark, rule):
    rng = random.Random(1)
    lengths = [rng.choice([1, 2, 5, 20, 45, 60]) for _ in range(900)]
    chunks_df = create_df(
        spark, "length long, offset string", [(length, "clash") for length in lengths]
    )
    capacity = Resources(100, 6, 4000)
    weights = Resources(1, 1, 1)
    packed_df = pack_chunks(
        chunks_df, capacity=capacity, weights=weights, rule=rule, group_size=200
    )
    sequences = defaultdict(dict)
    for sequence_id, offset, length in rows(
        packed_df, "sequence_id", "offset", "length"
    ):
        sequences[sequence_id][offset] = length
    assert sorted(
        length
        for length_by_offset in sequences.values()
        for length in length_by_offset.values()
    ) == sorted(lengths)
    for length_by_offset in sequences.values():
        *offsets, n_tokens = accumulate(length_by_offset.values(), initial=0)
        assert list(length_by_offset) == offsets
        assert (
            n_tokens <= 100
            and len(length_by_offset) <= 6
            and sum(length**2 for length in length_by_offset.values()) <= 4000
        )


@pytest.mark.parametrize(("length", "offsets"), [(25, [0, 25, 50, 75]), (60, [0])])
def test_merges_underfilled_sequences_across_groups_when_they_fit(
    spark, length, offsets
):
    chunks_df = create_df(
        spark, "n long, length long", [(n, length) for n in range(400)]
    )
    packed_rows = rows(
        pack_chunks(chunks_df, capacity=Resources(100, 10, 10_000), group_size=16),
        "sequence_id",
        "offset",
        "n",
    )
    sequences = defaultdict(list)
    for sequence_id, offset, _ in packed_rows:
        sequences[sequence_id].append(offset)
    assert sorted(n for _, _, n in packed_rows) == list(range(400))
    assert list(sequences.values()) == [offsets] * (400 // len(offsets))


@pytest.mark.parametrize("rule", ["norm", "dot"])
def test_resource_weights_determine_best_fit(rule):
    lengths = np.array([90, 20, 20, 20, 5])
    capacity = Resources(100, 4, 10_000)
    assert best_fit(lengths, capacity, Resources(1, 0, 0), rule)[0].tolist() == [
        0,
        1,
        1,
        1,
        0,
    ]
    assert best_fit(lengths, capacity, Resources(0, 1, 0), rule)[0].tolist() == [
        0,
        1,
        1,
        1,
        1,
    ]


def test_default_packing_is_within_half_a_percent_of_lower_bound():
    lengths = np.sort(
        np.random.default_rng(0).lognormal(6.4, 1, 4096).astype(int).clip(1, 4096)
    )[::-1]
    sequence_ids, _ = best_fit(lengths, DEFAULT_CAPACITY, DEFAULT_WEIGHTS, "norm")
    assert sequence_ids.max() + 1 <= 1.005 * math.ceil(lengths.sum() / 4096)


def test_best_fit_raises_when_chunk_exceeds_capacity():
    with pytest.raises(ValueError, match="exceeds"):
        best_fit(np.array([80]), Resources(100, 4, 5000), DEFAULT_WEIGHTS, "norm")


def test_fill_plan_materializes_stored_plan_and_rejects_changed_documents(spark):
    docs = documents(spark, EDGE_CASE_ROWS)
    plan_df = stage_to_parquet(plan_sequences(docs))
    sequences = dict(rows(fill_plan(plan_df, docs), "sequence_id", "ids"))
    placements = rows(plan_df, "sequence_id", "offset", "length", "ids_crc32")
    assert sum(map(len, sequences.values())) == 4 * sum(
        length for _, _, length, _ in placements
    )
    for sequence_id, offset, length, checksum in placements:
        assert (
            zlib.crc32(sequences[sequence_id][4 * offset : 4 * (offset + length)])
            == checksum
        )
    with pytest.raises(Exception, match="document 9004 differs from the plan"):
        fill_plan(
            plan_df.where("doc_id = 9004"), documents(spark, [(9004, "changed")])
        ).collect()


def test_handles_empty_input(spark):
    assert rows(pack_chunks(chunk_documents(documents(spark, [])))) == []
