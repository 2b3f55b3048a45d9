import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    random_text,
    read_sample_table,
    with_conflicting_columns,
)
from wardlens.llm.jobs import repeated_bytes
from wardlens.llm.repeats import find_repeats, remove_repeats
from wardlens.llm.suffix_arrays import longest_previous_factors, suffix_array


def brute_force_repeats(texts, length, keep_first):
    """Index all `length`-byte substrings; return each text's duplicate spans and remaining bytes."""
    texts = [(text or "").encode() for text in texts]
    substring_index = defaultdict(list)
    for doc_index, text in enumerate(texts):
        for start in range(len(text) - length + 1):
            substring_index[text[start : start + length]].append((doc_index, start))
    removal_masks = [np.zeros(len(text), bool) for text in texts]
    for occurrences in substring_index.values():
        for doc_index, start in (
            occurrences[keep_first:] if len(occurrences) > 1 else ()
        ):
            removal_masks[doc_index][start : start + length] = True
    results = []
    for text, mask in zip(texts, removal_masks):
        boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False)).tolist()
        remaining = np.frombuffer(text, np.uint8)[~mask].tobytes()
        results.append((list(zip(boundaries[::2], boundaries[1::2])), remaining))
    return results


def collect_results(df):
    rows = sorted(df.collect(), key=lambda row: (row.doc_id is None, row.doc_id))
    return [([tuple(span) for span in row.spans], bytes(row.kept)) for row in rows]


@given(st.text("ab\x00", min_size=8, max_size=60), st.integers(1, 8))
def test_longest_previous_factors_match_brute_force(text, depth):
    starts = np.arange(len(text) - depth + 1)[::-1]
    order, lcp = suffix_array(np.frombuffer(text.encode(), np.uint8), starts, depth)
    positions = starts[order]
    prefixes = [text[start : start + depth] for start in positions]
    assert prefixes == sorted(prefixes)
    for rank, (length, source) in enumerate(
        zip(*longest_previous_factors(positions, lcp))
    ):
        common_prefixes = (
            os.path.commonprefix([prefixes[rank], text[n:]])
            for n in range(positions[rank])
        )
        assert length == max(map(len, common_prefixes), default=0)
        if length:
            assert positions[source] < positions[rank]
            assert prefixes[source][:length] == prefixes[rank][:length]


@pytest.mark.parametrize(
    "length, keep_first, max_suffixes",
    [(31, True, 1 << 17), (20, False, 90), (9, True, 90)],
)
def test_spans_match_brute_force_regardless_of_anchor_partitioning(
    spark, length, keep_first, max_suffixes
):
    rng = random.Random(length)
    passage = random_text(12, 0)
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            random_text(4, n) + passage[rng.randrange(30) :] + random_text(4, -n)
            for n in range(1, 40)
        ),
        *("".join(rng.choices("ab", k=300)) for _ in range(5)),
        *(random_text(9, 77)[:end] for end in (length - 1, length, length + 1)),
        "abc" * 400,
        random_text(30_000, 99) + passage,
    ]
    result_df = find_repeats(
        make_documents_df(spark, texts), length, keep_first, max_suffixes=max_suffixes
    )
    assert collect_results(result_df) == brute_force_repeats(texts, length, keep_first)


def test_matches_do_not_cross_document_boundaries(spark, fragmented):
    texts = ["0123456789abcde", "fghijklmnopqrst", "--abcdefghij--", "klmnopqrst"]
    actual = collect_results(
        find_repeats(make_documents_df(spark, texts).coalesce(1).sort("doc_id"), 10)
    )
    assert [spans for spans, _ in actual] == [[], [], [], [(0, 10)]]


def test_handles_duplicate_rows_null_ids_and_conflicting_columns(spark):
    text = random_text(10, 0)
    rows = [(1, text), (1, text), (2, text), (None, text)]
    docs = with_conflicting_columns(
        make_documents_df(spark, rows),
        "found",
        "doc",
        "variant",
        "covered",
        "spans",
        "kept",
    )
    result_df = find_repeats(docs, 20, max_suffixes=2)
    assert [remaining for _, remaining in collect_results(result_df)] == [
        text.encode(),
        text.encode(),
        b"",
        b"",
    ]
    assert result_df.columns == docs.columns and result_df.first().found == "found"
    assert find_repeats(make_documents_df(spark, [])).collect() == []


def test_removal_keeps_first_occurrence_and_respects_utf8_boundaries(spark):
    passage = random_text(40, 0)
    texts = [f"aé{passage}é", f"bĩ{passage}è", passage, None, "", "short"]
    docs = with_conflicting_columns(
        make_documents_df(spark, texts).withColumn("n_chars", F.length("text")),
        "row",
        "kept",
    )
    deduplicated_df = remove_repeats(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert Counter(tuple(row)[:4] for row in deduplicated_df.collect()) == Counter(
        [
            (0, texts[0], len(texts[0]), "row"),
            (1, "bĩè", 3, "row"),
            (3, None, None, "row"),
        ]
        + [(4, "", 0, "row"), (5, "short", 5, "row")]
    )


def test_report_matches_brute_force(spark, tiny_dir):
    rows = read_sample_table(tiny_dir, "documents")
    results = brute_force_repeats([row["text"] for row in rows], 200, False)
    expected = []
    for row, (spans, remaining) in zip(rows, results):
        n_bytes = len(row["text"].encode())
        digest = hashlib.sha256(remaining).hexdigest()
        expected.append(
            (row["doc_id"], n_bytes, n_bytes - len(remaining), len(spans), digest)
        )
    assert any(row[2] for row in expected)
    assert sorted(map(tuple, repeated_bytes(spark, tiny_dir).collect())) == sorted(
        expected
    )
