import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from opsloom.llm import near_duplicates
from opsloom.llm.batches import unpack_binary
from opsloom.llm.components import connected_components
from opsloom.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from opsloom.llm.odd_sketches import Similarity, estimate_jaccard
from opsloom.operators import joins
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    sort_nulls_first,
    generate_words,
    generate_text,
)
from tests.support import create_df, rows


def shingles(text, size):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + size])
        for start in range(max(len(words) - size + 1, 1))
        if words
    }


def groups_of(nodes, edges):
    component_by_node = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = component_by_node[src] | component_by_node[dst]
        component_by_node.update(dict.fromkeys(merged, merged))
    return component_by_node


def brute_force_near_duplicates(records, shingle_size):
    shingle_sets = [shingles(text, shingle_size) for _, text in records]
    pairs = combinations(
        [n for n, shingle_set in enumerate(shingle_sets) if shingle_set], 2
    )
    edges = [
        (a, b)
        for a, b in pairs
        if 9 * len(shingle_sets[a] & shingle_sets[b])
        >= 4 * (len(shingle_sets[a]) + len(shingle_sets[b]))
    ]
    return sort_nulls_first(
        (
            records[n][0],
            len(shingle_sets[n]),
            min({records[m][0] for m in component} - {None}, default=None),
        )
        for n, component in groups_of(range(len(shingle_sets)), edges).items()
    )


def edited(words, n_edits, seed):
    edit_positions = set(random.Random(seed).sample(range(len(words)), n_edits))
    return " ".join(
        f"edit{seed}" if position in edit_positions else word
        for position, word in enumerate(words)
    )


@pytest.mark.parametrize(
    ("size", "tile_sets", "crowded"), [(2, 1024, 256), (2, 7, 5), (5, 16, 10)]
)
def test_near_duplicate_groups_match_brute_force(
    spark, monkeypatch, size, tile_sets, crowded
):
    monkeypatch.setattr(near_duplicates, "TILE_SETS", tile_sets)
    monkeypatch.setattr(near_duplicates, "CROWDED", crowded)
    base_words = generate_words(60 * size, "base")
    sliding_window_words = generate_words(400, "drift")
    texts = [
        *(edited(base_words, n % 12, n) for n in range(120)),
        *(
            " ".join(sliding_window_words[start : start + 100])
            for start in range(0, 300, 10)
        ),
        *(f"{generate_text(50, 'shared')} {generate_text(n, n)}" for n in range(40)),
        *[generate_text(30, "copy"), generate_text(30, "copy").upper()] * 2,
        *["word", " WORD\n", "É", "é", "word word", "a b a", "b a b"] * 2,
    ]
    random.Random(1).shuffle(texts)
    records = [*enumerate(texts), *EDGE_CASE_ROWS, (None, texts[0]), (9005, texts[1])]
    result_df = find_near_duplicates(
        documents(spark, records), Similarity(shingle_words=size)
    )
    assert rows(
        result_df, "doc_id", "n_shingles", "component_id"
    ) == brute_force_near_duplicates(records, size)


@pytest.mark.parametrize("broadcast_limit", [0, joins.MAX_BROADCAST_BYTES])
def test_deduplication_keeps_one_row_per_group_with_inclusive_threshold(
    spark, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_limit)
    words = [f"w{n}" for n in range(105)]
    at_threshold = [(2, " ".join(words[:84])), (1, " ".join(words[:104]))]
    below_threshold = [
        (3, " ".join(reversed(words[:84]))),
        (4, " ".join(reversed(words))),
    ]
    edge_cases = [
        (5, None),
        (6, None),
        (7, "twice"),
        (7, "twice"),
        (None, "twice"),
        (None, "alone"),
    ]
    docs = documents(spark, at_threshold + below_threshold + edge_cases)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert rows(deduplicated_df, "doc_id") == [
        (None,),
        (1,),
        (3,),
        (4,),
        (5,),
        (6,),
        (7,),
    ]


def test_handles_empty_input(spark):
    assert rows(find_near_duplicates(documents(spark, []))) == []


def test_odd_sketches_estimate_higher_similarities_more_precisely():
    def estimation_errors(n_edits):
        for seed in range(100):
            pair = [
                edited(generate_words(400, seed), count, seed) for count in (0, n_edits)
            ]
            sketch_a, sketch_b = unpack_binary(
                Similarity(2).signatures(pa.array(pair))["sketch"], np.uint64
            )[0].reshape(2, -1)
            shingles_a, shingles_b = (shingles(text, 2) for text in pair)
            yield estimate_jaccard(np.bitwise_count(sketch_a ^ sketch_b).sum()) - len(
                shingles_a & shingles_b
            ) / len(shingles_a | shingles_b)

    errors_at_threshold = np.array(list(estimation_errors(22)))
    errors_near_one = np.array(list(estimation_errors(2)))
    assert abs(errors_at_threshold.mean()) < 0.01
    assert errors_near_one.std() < 0.012 < errors_at_threshold.std() < 0.032


def test_connected_components_by_contraction_match_brute_force(spark):
    rng = random.Random(1)
    chain = rng.sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:]),
        *((300, n) for n in range(200, 240)),
        (7, 7),
        (500, 501),
        (501, 500),
    ]
    component_by_node = groups_of({node for edge in edges for node in edge}, edges)
    result_df = connected_components(
        create_df(spark, "node long, other long", edges), max_local_links=10
    )
    assert rows(result_df) == sorted(
        (node, min(component_by_node[node]))
        for node in component_by_node
        if node != min(component_by_node[node])
    )
