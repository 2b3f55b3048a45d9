"""Near-duplicate detection using a chosen-path similarity join on MinHash signatures.

1. Deduplicate documents with identical shingle sets, so later steps process one row per set.
2. Use chosen-path trees to group potentially similar sets into candidate clusters.
3. Verify edges within each cluster against the full shingle sets.
4. Compute duplicate groups as the connected components of the verified edges.

No step materializes all pairs in a group; only spanning edges are emitted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, first, isnotnull

from wardlens.llm.chosen_path import find_candidate_edges
from wardlens.llm.components import connected_components
from wardlens.llm.confirmation import JaccardSimilarity, find_verified_edges
from wardlens.llm.joins import skew_join_groups
from wardlens.llm.shingles import SIGNATURE_COLUMNS, signatures
from wardlens.llm.tasks import with_memory_release
from wardlens.llm.texts import text_bytes
from wardlens.storage.scratch import ScratchWorkspace, materialize

WORD_CHARACTER = r"[^\x20\x09-\x0D]"


def group_near_duplicates(
    docs: DataFrame,
    width: int = 5,
    percent: int = 80,
    recall: float = 0.999,
    leaf_size: int = 128,
    block_size: int = 512,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and a `kept` flag for each input row.

    Two documents match if the Jaccard similarity of their `width`-word shingle sets is at least
    `percent` percent. `component_id` is the smallest id in the connected component, and that
    document is kept. There are no false positives. A true match is found with probability at least
    `recall`, and almost certainly unless it is at the threshold and among more than `leaf_size`
    highly similar texts.

    Null or blank texts have no shingles and no matches. Rows sharing an id are treated as one
    document, which can match on any of its texts. Rows with a null id are excluded from matching
    and kept, with a null component. Other columns are ignored. Each task compares at most about
    twice `block_size` texts.
    """
    if width < 1 or not 0 < percent <= 100 or not 0 < recall < 1:
        raise ValueError("Expected width >= 1, 0 < percent <= 100 and 0 < recall < 1")
    texts = docs.select(col("doc_id").cast("bigint"), text_bytes().alias("text"))
    is_eligible = isnotnull("doc_id") & (col("n_shingles") > 0)
    with ScratchWorkspace(docs.sparkSession) as workspace:
        doc_signatures = workspace.store(
            texts.mapInArrow(with_memory_release(signatures, width), SIGNATURE_COLUMNS)
        )
        distinct_sets = workspace.store(
            doc_signatures.filter(is_eligible)
            .groupBy("digest")
            .agg(
                F.min("doc_id").alias("doc_id"),
                count("*").alias("size"),
                first("signature").alias("signature"),
            )
        )
        candidate_edges, centrality = find_candidate_edges(
            distinct_sets.select("doc_id", "signature"),
            percent / 100,
            recall,
            leaf_size,
            workspace,
        )
        candidate_docs = workspace.store(
            texts.filter(col("text").cast("string").rlike(WORD_CHARACTER))
            .join(
                connected_components(candidate_edges, workspace).toDF(
                    "doc_id", "cluster"
                ),
                "doc_id",
            )
            .distinct()
            .join(centrality, "doc_id", "left")
        )
        verified_edges = find_verified_edges(
            candidate_docs, JaccardSimilarity(width, percent), block_size, workspace
        )
        groups = workspace.store(
            distinct_sets.join(
                connected_components(verified_edges, workspace),
                col("doc_id") == col("id"),
                "left",
            ).select(
                "digest", "size", coalesce("component", "doc_id").alias("component_id")
            )
        )
        doc_digests = doc_signatures.drop("signature")
        grouped = skew_join_groups(
            doc_digests.filter(is_eligible), groups, "digest"
        ).drop("size")
        ineligible = doc_digests.filter(~is_eligible).withColumn(
            "component_id", col("doc_id")
        )
        is_kept = col("doc_id").eqNullSafe(col("component_id")).alias("kept")
        return materialize(
            grouped.unionByName(ineligible).select(
                "doc_id", "n_shingles", "component_id", is_kept
            )
        )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 80
) -> DataFrame:
    """Keep each group's lowest-id document with its original columns, dropping repeated rows."""
    duplicates = group_near_duplicates(docs, width, percent).filter(~col("kept"))
    canonical_docs = docs.join(
        duplicates, docs["doc_id"] == duplicates["doc_id"], "left_anti"
    )
    return canonical_docs.dropDuplicates(["doc_id", "text"])
