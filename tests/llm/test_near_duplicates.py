import itertools
import random

import pytest

from tests.helpers import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    random_text,
    read_sample_table,
    with_conflicting_columns,
    words,
)
from wardlens.llm import components, joins
from wardlens.llm.chosen_path import plan_search
from wardlens.llm.components import EDGE_COLUMNS, connected_components
from wardlens.llm.jobs import near_duplicate_groups
from wardlens.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from wardlens.storage.scratch import ScratchWorkspace


def reference_components(ids, edges):
    component = {node: {node} for node in ids}
    for src, dst in edges:
        if component[src] is not component[dst]:
            merged = component[src] | component[dst]
            component.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in component.items()}


def brute_force_groups(texts, shingle_size, threshold_percent):
    shingle_sets = []
    for text in texts:
        tokens = (text or "").encode().lower().split()
        n_shingles = max(len(tokens) - shingle_size + 1, bool(tokens))
        shingle_sets.append(
            {tuple(tokens[start : start + shingle_size]) for start in range(n_shingles)}
        )
    edges = [
        (a, b)
        for (a, left), (b, right) in itertools.combinations(enumerate(shingle_sets), 2)
        if (overlap := len(left & right))
        and 100 * overlap >= threshold_percent * (len(left) + len(right) - overlap)
    ]
    component_ids = reference_components(range(len(texts)), edges)
    return [
        (n, len(shingle_sets[n]), component_ids[n], component_ids[n] == n)
        for n in range(len(texts))
    ]


def apply_random_edits(tokens, n_edits, rng):
    edited = list(tokens)
    for position in rng.sample(range(len(edited)), n_edits):
        edited[position] = rng.choice(["common", f"rare{rng.random()}"])
    return " ".join(edited)


@pytest.fixture
def every_key_is_hot(monkeypatch):
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 20)


def test_connected_components_on_path_and_star_graphs(
    spark, monkeypatch, every_key_is_hot
):
    monkeypatch.setattr(components, "EDGES_PER_TASK", 1)
    path = random.Random(0).sample(range(100), 100)
    edges = [
        *itertools.pairwise(path),
        *((500, n) for n in range(400, 450)),
        (7_000, 7_000),
    ]
    expected = reference_components([*path, *range(400, 450), 500], edges[:-1])
    random.Random(1).shuffle(edges)
    with ScratchWorkspace(spark) as workspace:
        actual = dict(
            connected_components(
                spark.createDataFrame(edges, EDGE_COLUMNS), workspace
            ).collect()
        )
    assert actual == expected


def test_higher_recall_and_lower_thresholds_require_more_trees():
    assert (
        plan_search(0.85, 0.99)[0]
        < plan_search(0.85, 0.999)[0]
        < plan_search(0.6, 0.999)[0]
    )
    assert plan_search(1.0, 0.999) == (1, 128)


def test_handles_edge_cases_transitive_matches_and_threshold_boundary(
    spark, fragmented
):
    chain_tokens = [f"w{n}" for n in range(200)]
    long_text = random_text(40_000, 5)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *(" ".join(chain_tokens[start : start + 60]) for start in range(0, 90, 3)),
        *(" ".join(words(22, 1)[:n_words]) for n_words in (22, 19)),
        *(" ".join(words(21, 2)[:n_words]) for n_words in (21, 18)),
        *("Two\nWORDS", "two words", "words two", "École x", "école x"),
        *(long_text, f"{long_text} and a tail"),
    ]
    expected = brute_force_groups(texts, 3, 85)
    assert (
        collect_sorted_rows(
            group_near_duplicates(make_documents_df(spark, texts), 3, 85)
        )
        == expected
    )
    assert [row[3] for row in expected[56:60]] == [True, False, True, True]


@pytest.mark.parametrize("width, percent", [(5, 80), (3, 100)])
def test_large_near_duplicate_clusters_match_brute_force(
    spark, every_key_is_hot, width, percent
):
    rng, template = random.Random(0), words(150, 0)
    variant = apply_random_edits(template, 5, rng).split()
    texts = [
        *(apply_random_edits(template, rng.randint(0, 5), rng) for _ in range(200)),
        *(apply_random_edits(variant, rng.randint(0, 3), rng) for _ in range(60)),
        *(f"{' '.join(template)} {random_text(45, n)}" for n in range(1, 20)),
        *(random_text(50, n) for n in range(100, 130)),
    ]
    rng.shuffle(texts)
    result_df = group_near_duplicates(
        make_documents_df(spark, texts), width, percent, 0.99999, 8, 16
    )
    assert collect_sorted_rows(result_df) == brute_force_groups(texts, width, percent)


def test_handles_duplicate_rows_null_ids_and_conflicting_columns(spark):
    text = random_text(30, 0)
    rows = [(1, text), (1, text), (2, text), (None, text), (3, None), (4, None)]
    docs = with_conflicting_columns(
        make_documents_df(spark, rows), "kept", "component_id", "digest", "size"
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id", "kept") == [
        (1, "kept"),
        (3, "kept"),
        (4, "kept"),
        (None, "kept"),
    ]
    assert group_near_duplicates(make_documents_df(spark, [])).collect() == []


def test_report_matches_brute_force(spark, tiny_dir):
    rows = sorted(
        read_sample_table(tiny_dir, "documents"), key=lambda row: row["doc_id"]
    )
    expected = brute_force_groups([row["text"] for row in rows], 3, 85)
    assert not all(row[3] for row in expected)
    assert collect_sorted_rows(near_duplicate_groups(spark, tiny_dir)) == expected
