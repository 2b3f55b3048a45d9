import random
import re

from hypothesis import given
from hypothesis import strategies as st

from tests.helpers import physical_plan, collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    random_text,
    read_sample_table,
    with_conflicting_columns,
    words,
)
from wardlens.llm.decontamination import (
    drop_contaminated,
    min_substring_edit_distance,
    find_test_items,
)
from wardlens.llm.jobs import benchmark_leaks


def reference_edit_distance(pattern, text):
    row = [0] * (len(text) + 1)
    for i, pattern_token in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, text_token in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (pattern_token != text_token),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row)


def make_items_df(spark, texts):
    return make_documents_df(spark, texts).withColumnRenamed("doc_id", "item_id")


def collect_matches(df):
    return [
        [tuple(match) for match in row[1]]
        for row in collect_sorted_rows(df, "doc_id", "matches")
    ]


@given(
    st.lists(st.integers(0, 2), min_size=1, max_size=80), st.lists(st.integers(0, 3))
)
def test_bit_parallel_edit_distance_matches_reference(pattern, text):
    assert min_substring_edit_distance(pattern, text) == reference_edit_distance(
        pattern, text
    )


def test_finds_exactly_the_matches_within_max_edit_distance(spark, fragmented):
    rng = random.Random(0)
    items = [words(n, n) for n in (5, 9, 14, 23, 70)]
    texts = []
    for doc_id in range(150):
        edited = list(rng.choice(items))
        for _ in range(rng.randint(0, len(edited) // 3)):
            position = rng.randrange(len(edited))
            edited[position : position + rng.randint(0, 1)] = ["new"] * rng.randint(
                0, 1
            )
        texts.append(words(rng.randint(0, 3), -doc_id) + edited + words(doc_id % 3, 99))
    docs = make_documents_df(spark, map(" ".join, texts))
    items_df = make_items_df(spark, map(" ".join, items))
    expected = [
        [
            (n, d)
            for n, item in enumerate(items)
            if (d := reference_edit_distance(item, text)) <= len(item) // 5
        ]
        for text in texts
    ]
    assert any(expected) and not all(expected)
    assert collect_matches(find_test_items(docs, items_df, block_bytes=500)) == expected


def test_handles_case_punctuation_unicode_and_document_boundaries(spark):
    items = [
        "Wie groß ist die Erde, über alles?",
        "東京は日本の首都です",
        "one two three four five six",
    ]
    texts = [
        "«WIE GROß — ist\ndie „Erde“ ÜBER alles»",
        "問:東京は日本の首都だす。",
        "one two three",
        "four five six",
    ]
    docs = make_documents_df(spark, texts).coalesce(1).sort("doc_id")
    assert collect_matches(find_test_items(docs, make_items_df(spark, items))) == [
        [(0, 0)],
        [(1, 1)],
        [],
        [],
    ]


def test_handles_edge_cases_in_documents_and_benchmark_items(spark):
    item = random_text(10, 0)
    items_df = make_items_df(
        spark, [(0, None), (1, ""), (2, "a"), (3, item), (3, item), (4, "x " * 10)]
    )
    texts = [
        *EDGE_CASE_TEXTS,
        f"{random_text(80_000, 1)} {item}",
        "x " * 20_000,
        (50, item),
        (50, item),
    ]
    docs = with_conflicting_columns(
        make_documents_df(spark, texts), "matches", "contaminated", "item_id"
    )
    expected = [[]] * len(EDGE_CASE_TEXTS) + [[(3, 0)], [(4, 0)], [(3, 0)], [(3, 0)]]
    assert collect_matches(find_test_items(docs, items_df)) == expected
    assert collect_sorted_rows(drop_contaminated(docs, items_df), "matches") == [
        ("matches",)
    ] * len(EDGE_CASE_TEXTS)
    assert drop_contaminated(docs, make_items_df(spark, [])).count() == len(texts)
    assert find_test_items(make_documents_df(spark, []), items_df).collect() == []


def test_report_flags_contaminated_documents_without_shuffle(spark, small_dir):
    def normalize(text):
        return " ".join(re.findall(r"[^\W_]+", text.lower()))

    items = [
        normalize(row["text"]) for row in read_sample_table(small_dir, "benchmark")
    ]
    texts = {
        row["doc_id"]: normalize(row["text"])
        for row in read_sample_table(small_dir, "documents")
    }
    contaminated_ids = {
        doc_id for doc_id, text in texts.items() if any(item in text for item in items)
    }
    report_df = benchmark_leaks(spark, small_dir)
    assert (
        contaminated_ids
        and {row.doc_id for row in report_df.collect() if row.contaminated}
        == contaminated_ids
    )
    assert "Exchange" not in physical_plan(report_df)
