"""Cluster near-duplicates as connected components, linking documents by the Jaccard similarity of word shingles.

1. Collapse documents with the same word sequence into one node, and MinHash it into one LSH bucket per band.
2. Treat each bucket as a star graph: compare members only with the centre (the smallest node id), using their
   full shingle sets.
3. Members that do not match the centre may still match each other. For buckets that still span multiple clusters,
   apply prefix filtering: regroup the members by their rarest shingles, at least one of which two similar sets
   must share. Repeat the star comparisons until every group is resolved. Bucket sizes are not capped.

Every edge is verified, and similar nodes that share a bucket always end up in the same cluster. With the default
bands, LSH misses about five in a million pairs at similarity 0.8, and far fewer at higher similarities.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    least,
    monotonically_increasing_id,
    pmod,
    row_number,
    shiftrightunsigned,
    size,
    struct,
    when,
    xxhash64,
)

from cabledger.llm import corpus
from cabledger.llm.batches import split_batches_by_size
from cabledger.llm.corpus import document_key, text_or_empty, drop_documents_by_key
from cabledger.llm.groups import (
    checkpoint_rows,
    canonical_key_aggregate,
    salted_join,
    row_count,
    with_group_aggregates,
)
from cabledger.llm.minhash import (
    MinHasher,
    parity_sketch,
    shingle_hashes,
    shingles,
    words_of,
)
from cabledger.operators.components import connected_components

# Approximate number of star centres per unresolved group in the first pass, and the growth factor for later passes.
STAR_GROWTH = 32

# Approximate number of group members per tile (salt bucket). A group's centres are replicated once per tile.
MEMBERS_PER_TILE = 256

_PARITY_WORDS = 16


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold, shingling and LSH parameters. Use fewer ``band_rows`` for a lower threshold."""

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 40
    band_rows: int = 6

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.bands, self.band_rows) < 1
        ):
            raise ValueError(
                "the threshold must lie in (0, 1], and the sizes must be positive"
            )

    def is_met(self, intersection: Column | int, union: Column | int) -> Column | bool:
        """Check the Jaccard threshold using integer arithmetic, so that pairs exactly at the threshold match."""
        ratio = Fraction(self.threshold).limit_denominator(1_000_000)
        return intersection * ratio.denominator >= union * ratio.numerator


def find_near_duplicate_clusters(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in its cluster) and ``kept``.

    A null text or a text without words has no shingles and forms its own cluster. Duplicate rows get the same result,
    and ``component_id`` is null only if the cluster has no other id. Extra columns are not read, and empty input
    returns no rows.
    """
    return _assign_clusters(docs, similarity).select(
        col("key.id").alias("doc_id"),
        "n_shingles",
        col("first.key.id").alias("component_id"),
        (col("key") == col("first.key")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one row per cluster from `find_near_duplicate_clusters`, preserving all columns."""
    return drop_documents_by_key(
        docs, _assign_clusters(docs, similarity).where(col("key") != col("first.key"))
    )


def _assign_clusters(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    texts = docs.select(document_key(), text_or_empty().cast("binary").alias("text"))
    sketches = checkpoint_rows(
        _compute_sketches(texts, similarity).withColumn(
            "row", monotonically_increasing_id()
        )
    )
    digest_groups = with_group_aggregates(
        sketches, ["digest"], "row", node=(F.min, "row")
    )
    node_id = when(col("n_shingles") == 0, col("row")).otherwise(col("node"))
    members = checkpoint_rows(digest_groups.withColumn("node", node_id).drop("digest"))
    nodes = members.where(col("row") == col("node"))

    node_buckets = nodes.select("node", explode("buckets").alias("bucket"))
    stars = with_group_aggregates(
        node_buckets, ["bucket"], "node", centre=(F.min, "node"), size=row_count()
    )
    stars = checkpoint_rows(stars.where(col("size") > 1))
    candidate_keys = nodes.join(stars.select("node").distinct(), "node").select(
        "key", "node"
    )
    candidate_texts = texts.join(
        candidate_keys.hint("shuffle_hash"), "key"
    ).dropDuplicates(["key"])
    candidates = checkpoint_rows(candidate_texts.select("node", "text"))

    edges = (
        stars.select("node", "centre").where(col("node") != col("centre")).distinct()
    )
    roots = connected_components(_verify_candidate_edges(edges, candidates, similarity))
    root_bounds = with_group_aggregates(
        _with_roots(stars, roots),
        ["bucket"],
        "node",
        low=(F.min, "root"),
        high=(F.max, "root"),
    )
    unresolved_nodes = (
        root_bounds.where(col("low") != col("high")).select("node").distinct()
    )
    prefixes = _build_shingle_prefixes(
        candidates.join(unresolved_nodes, "node", "left_semi"), similarity
    )
    roots = _merge_clusters(prefixes, roots, candidates, similarity)
    clustered = salted_join(members.drop("buckets"), roots, "node", "row", "left")
    return with_group_aggregates(
        clustered.withColumn("root", coalesce("root", "node")),
        ["root"],
        "row",
        first=canonical_key_aggregate(),
    )


def _compute_sketches(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def sketch_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = MinHasher(similarity.bands, similarity.band_rows)
        for batch in split_batches_by_size(batches, "text"):
            digests, shingle_counts, buckets = [], [], []
            for words in map(words_of, batch["text"].to_pylist()):
                hashes = shingle_hashes(words, similarity.shingle_words)
                digests.append(hashlib.sha256(b" ".join(words)).digest())
                shingle_counts.append(len(hashes))
                buckets.append(hasher.buckets(hashes))
            yield pa.record_batch(
                {
                    "key": batch["key"],
                    "digest": digests,
                    "n_shingles": shingle_counts,
                    "buckets": buckets,
                }
            )

    schema = f"key {dict(texts.dtypes)['key']}, digest binary, n_shingles bigint, buckets array<bigint>"
    return texts.mapInArrow(sketch_partition, schema)


def _verify_candidate_edges(
    edges: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Keep the ``(node, centre)`` edges that meet the threshold, comparing full shingle sets rather than hashes."""

    def verify_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            is_match = []
            last_centre = None
            centre_shingles = set()
            for centre, centre_text, text in zip(
                batch["centre"].to_pylist(), batch["centre_text"], batch["text"]
            ):
                if centre != last_centre:
                    last_centre = centre
                    centre_shingles = shingles(
                        words_of(centre_text.as_py()), similarity.shingle_words
                    )
                node_shingles = shingles(
                    words_of(text.as_py()), similarity.shingle_words
                )
                overlap = len(node_shingles & centre_shingles)
                is_match.append(
                    similarity.is_met(
                        overlap, len(node_shingles) + len(centre_shingles) - overlap
                    )
                )
            yield batch.select(["node", "centre"]).filter(
                pa.array(is_match, pa.bool_())
            )

    with_node_text = edges.join(texts.hint("merge"), "node")
    pairs = salted_join(
        with_node_text, texts.toDF("centre", "centre_text"), "centre", "node"
    )
    return checkpoint_rows(
        pairs.mapInArrow(verify_partition, "node bigint, centre bigint")
    )


def _with_roots(df: DataFrame, roots: DataFrame) -> DataFrame:
    """Add each node's cluster id as ``root``. A node has at most one row per band or shingle, which bounds skew."""
    return df.join(roots, "node", "left").withColumn("root", coalesce("root", "node"))


def _build_shingle_prefixes(
    texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Build each node's prefix: its shingles, rarest first, while the remaining count ``left`` can meet the threshold.

    Shingles unique to a node count towards its prefix but are dropped, so a node with enough of them yields no rows.
    """

    def shingle_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches, "text"):
            tokenized_texts = map(words_of, batch["text"].to_pylist())
            hash_arrays = [
                shingle_hashes(words, similarity.shingle_words)
                for words in tokenized_texts
            ]
            parities = [parity_sketch(hashes, _PARITY_WORDS) for hashes in hash_arrays]
            signed_hashes = [hashes.view(np.int64) for hashes in hash_arrays]
            yield pa.record_batch(
                {"node": batch["node"], "hashes": signed_hashes, "parity": parities}
            )

    shingle_sets = checkpoint_rows(
        texts.mapInArrow(
            shingle_partition, "node bigint, hashes array<bigint>, parity array<bigint>"
        )
    )
    exploded = shingle_sets.select(
        "node",
        size("hashes").cast("long").alias("size"),
        explode("hashes").alias("shingle"),
    )
    shared = with_group_aggregates(
        exploded, ["shingle"], "node", holders=row_count()
    ).where(col("holders") > 1)
    frequency_window = Window.partitionBy("node").orderBy(
        desc("holders"), desc("shingle")
    )
    ranked = shared.select(
        "shingle",
        "node",
        "size",
        row_number().over(frequency_window).cast("long").alias("left"),
    )
    prefixes = ranked.where(similarity.is_met(col("left"), col("size")))
    return checkpoint_rows(
        prefixes.join(shingle_sets.select("node", "parity").hint("merge"), "node")
    )


def _passes_overlap_bounds(similarity: SimilarityConfig) -> Column:
    """Check whether a member and its ``centre`` can meet the threshold under two upper bounds on their overlap.

    Positional filter: at their first shared shingle, the overlap is at most the smaller remaining shingle count.
    Parity filter: each differing parity bit implies a shingle that is in only one of the two sets.
    """
    total_size = col("size") + col("centre.size")
    node_parity = col("parity")
    centre_parity = col("centre.parity")
    hamming = sum(
        bit_count(node_parity[i].bitwiseXOR(centre_parity[i]))
        for i in range(_PARITY_WORDS)
    )
    max_overlap = least("left", "centre.left")
    return similarity.is_met(max_overlap, total_size - max_overlap) & similarity.is_met(
        total_size - hamming, total_size + hamming
    )


def _merge_clusters(
    prefixes: DataFrame,
    roots: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Merge clusters until every cross-cluster pair of nodes sharing a prefix shingle has been checked.

    Centres are sampled from outside each shingle group's largest cluster. Each centre is compared with the members
    of other clusters and then removed from the group.
    """
    centres_per_group = STAR_GROWTH
    while not prefixes.isEmpty():
        labelled = _with_roots(prefixes, roots)
        cluster_sizes = labelled.groupBy("shingle", "root").count()
        group_stats = cluster_sizes.groupBy("shingle").agg(
            F.max(struct("count", "root"))["root"].alias("main"),
            (F.sum("count") - F.max("count")).alias("strays"),
            ceil(F.sum("count") / MEMBERS_PER_TILE).alias("tiles"),
        )
        members = checkpoint_rows(
            salted_join(
                labelled, group_stats.where(col("strays") > 0), "shingle", "node"
            )
        )
        uniform = shiftrightunsigned(xxhash64("node"), 11) / 2.0**53
        is_centre = (col("root") != col("main")) & (
            uniform * col("strays") <= centres_per_group
        )
        centre = struct("node", "root", "size", "left", "parity").alias("centre")
        centres = members.where(is_centre).select("shingle", centre)
        salted = members.withColumn("tile", pmod(xxhash64("node"), "tiles"))
        is_canonical_pair = ~is_centre | (col("node") < col("centre.node"))
        is_cross_cluster = col("root") != col("centre.root")
        pairs = salted_join(salted, centres, "shingle", "tile").where(
            is_cross_cluster & is_canonical_pair & _passes_overlap_bounds(similarity)
        )
        edges = checkpoint_rows(
            pairs.select("node", col("centre.node").alias("centre")).distinct()
        )
        if (
            not edges.isEmpty()
            and not (
                verified_edges := _verify_candidate_edges(edges, texts, similarity)
            ).isEmpty()
        ):
            roots = connected_components(roots.union(verified_edges))
        prefixes = members.where(
            ~is_centre & (col("strays") > centres_per_group)
        ).select(prefixes.columns)
        centres_per_group *= STAR_GROWTH
    return roots


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster using four-word shingles and a Jaccard threshold of 0.8."""
    return find_near_duplicate_clusters(
        corpus.documents(spark, data_dir), SimilarityConfig(shingle_words=4)
    )
