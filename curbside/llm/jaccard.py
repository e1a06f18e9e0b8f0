"""An exact Jaccard self-join on word shingles, using a token-group matrix (Li, Yu and Koudas, 2021).

1. Count all shingles (*tokens*) and prune documents with too many unique tokens to reach the threshold.
2. Deduplicate identical sets, and bucket sets with the same min-hashes into groups of bounded size.
3. Find candidate group pairs in the matrix, an inverted index from token to groups. Matching sets share
   one of their rarest tokens (prefix filtering), so a frequent token alone produces no candidates.
4. Verify only the candidate groups whose token union overlaps enough with a query set.

Tokens are 64-bit hashes of the shingles, and sets are identified by a 128-bit hash of their tokens.
"""

from fractions import Fraction
from functools import partial
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curbside.llm import arrays
from curbside.llm.blocks import assign_shards, with_shared_keys
from curbside.llm.tables import select_keyed_texts, text_digest
from curbside.llm.tallies import SharedKeys
from curbside.llm.tasks import map_batches, map_groups, workspace
from curbside.llm.token_groups import TokenGroup
from curbside.llm.words import compute_shingle_sets
from curbside.operators.components import connected_components
from curbside.sources.scratch import stage

SHINGLE_WORDS = 5
SIMILARITY_THRESHOLD = 0.8

# Approximate limit on token bytes per group. Each set counts as at least 1/256 of this limit.
GROUP_BYTES = 1 << 20
_MIN_SET_BYTES = GROUP_BYTES // 256

# When at least this many groups share a token, they are first compared with a single hub group.
_CROWD = 8

_EDGE_BATCH_SIZE = 50_000
_SETS_SCHEMA = "doc_id long, digest long, n_shingles long, set_id binary, cell long, weight long, tokens binary"
_GROUPS_SCHEMA = """group_id binary, set_ids array<binary>, roots array<binary>, sizes array<long>, union binary, holds binary,
    probes array<long>, entries array<long>"""
_EDGES_SCHEMA = "node binary, neighbour binary, intersection long, union long"


class JaccardJoin:
    """A similarity self-join over ``doc_id, text`` rows. Token groups are built eagerly in shared storage.

    Two documents match if the Jaccard similarity of their sets of ``words``-word shingles is at
    least ``threshold``. A text with fewer words has one shingle. A null text or one without words
    has none and never matches. Ids need not be unique, and null ids sort last; duplicate rows are
    treated as one document. ``group_bytes`` does not affect the results.
    """

    def __init__(
        self,
        documents: DataFrame,
        words: int = SHINGLE_WORDS,
        threshold: float = SIMILARITY_THRESHOLD,
        group_bytes: int = GROUP_BYTES,
    ):
        if words < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "A shingle needs a word, and the threshold must be above 0 and at most 1"
            )
        self._documents = documents
        self._threshold = Fraction(threshold).limit_denominator(10**6)
        build_rows = partial(_build_set_rows, words, self._threshold)
        with workspace(documents.sparkSession) as persist:
            set_rows = with_shared_keys(
                select_keyed_texts(documents),
                partial(_extract_shingle_keys, words),
                build_rows,
                _SETS_SCHEMA,
            )
            deduplicated = stage(
                set_rows.dropDuplicates(["doc_id", "digest", "set_id"])
            )
            self._sets = persist(
                deduplicated.filter(F.isnull("cell")).drop("cell", "weight", "tokens")
            )

            sets = deduplicated.filter(F.isnotnull("cell")).drop("doc_id", "digest")
            sharded = assign_shards(sets, "cell", F.xxhash64("set_id"), group_bytes)
            self._groups = persist(
                map_groups(
                    sharded,
                    ["shard"],
                    partial(_build_groups, self._threshold),
                    _GROUPS_SCHEMA,
                )
            )

    def classes(self) -> DataFrame:
        """Return each row's ``doc_id, n_shingles`` and ``component_id``, the smallest id in its connected component."""
        rows = _join_on_document_key(
            select_keyed_texts(self._documents), self._leaders()
        )
        return rows.select(
            "doc_id", "n_shingles", F.col("leader.doc_id").alias("component_id")
        )

    def representatives(self) -> DataFrame:
        """Return one representative input row per connected component, with all its columns."""
        leaders = self._leaders().filter(
            "doc_id <=> leader.doc_id AND digest = leader.digest"
        )
        rows = self._documents.select(
            "doc_id", text_digest().alias("digest"), F.struct("*").alias("row")
        )
        row_number = F.row_number().over(
            Window.partitionBy("has_id", "id_or_zero", "digest").orderBy("digest")
        )
        return (
            _join_on_document_key(rows, leaders)
            .withColumn("copy", row_number)
            .filter("copy = 1")
            .select("row.*")
        )

    def pairs(self) -> tuple[DataFrame, DataFrame]:
        """Return all matching pairs of distinct sets, and the mapping from documents to sets.

        The columns are ``left_id, right_id, intersection, union`` and ``doc_id, representative_id``. A set is
        identified by its smallest document id. Unlike :meth:`classes`, the output is quadratic in near-duplicates.
        """
        members = self._sets.filter(F.isnotnull("set_id"))
        min_doc_ids = members.groupBy("set_id").agg(F.min("doc_id").alias("id"))
        self_pairs = self._groups.select(
            "group_id", F.col("group_id").alias("other_id")
        )
        edges = self._open(self._candidates().union(self_pairs), "set_ids").filter(
            "node != neighbour"
        )
        doc_edges = edges.join(min_doc_ids.toDF("node", "one"), "node").join(
            min_doc_ids.toDF("neighbour", "other"), "neighbour"
        )
        ordered_ids = F.least("one", "other").alias("left_id"), F.greatest(
            "one", "other"
        ).alias("right_id")
        membership = members.join(min_doc_ids, "set_id").select(
            "doc_id", F.col("id").alias("representative_id")
        )
        return (
            doc_edges.select(*ordered_ids, "intersection", "union").distinct(),
            membership,
        )

    def _leaders(self) -> DataFrame:
        """Return each document's ``doc_id, digest, n_shingles``, with the first document of its component as ``leader``."""
        sort_key = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "digest")
        roots = self._groups.select(F.inline(F.arrays_zip("set_ids", "roots"))).toDF(
            "set_id", "node"
        )
        with workspace(roots.sparkSession) as persist:
            clustered = persist(
                self._sets.join(
                    connected_components(roots, self._bridges()).drop("node"), "set_id"
                )
            )
            # Materialize separately so that adaptive execution can split the skewed join for a huge component.
            leaders = persist(
                clustered.groupBy("component").agg(F.min(sort_key).alias("leader"))
            )
        singletons = self._sets.filter(F.isnull("set_id")).withColumn(
            "leader", sort_key
        )
        return (
            clustered.join(leaders, "component")
            .drop("component")
            .unionByName(singletons)
        )

    def _bridges(self) -> DataFrame:
        """Return enough edges between the roots of different groups to preserve the connected components.

        Large clusters of near-duplicates span many groups with the same tokens. These are first compared
        with one hub group per token, so pairs that end up within the same component can be skipped.
        """
        hub = F.max(F.struct("members", "group_id"))["group_id"]
        token_stats = (
            self._entries("entries")
            .groupBy("token")
            .agg(F.count("*").alias("groups"), hub.alias("hub"))
        )
        hub_pairs = self._entries("probes").join(
            token_stats.filter(F.col("groups") >= _CROWD), "token"
        )
        hub_edges = stage(
            self._open(
                hub_pairs.select("group_id", "hub").filter("group_id != hub"), "roots"
            )
        )
        if hub_edges.isEmpty():
            return self._open(self._candidates(), "roots")

        roots = self._groups.select(
            "group_id", F.explode(F.array_distinct("roots")).alias("node")
        )
        components_by_group = connected_components(roots, hub_edges).groupBy("group_id")
        single_component = F.when(
            F.min("component") == F.max("component"), F.min("component")
        )
        labels = components_by_group.agg(
            F.coalesce(single_component, F.concat("group_id", F.lit(b"mixed"))).alias(
                "label"
            )
        )
        return hub_edges.union(self._open(self._candidates(stage(labels)), "roots"))

    def _entries(self, tokens_col: str, labels: DataFrame | None = None) -> DataFrame:
        """Explode the matrix to one row per ``token`` and group, with size statistics and a label (default: the group id)."""
        size_bounds = F.array_min("sizes").alias("least"), F.array_max("sizes").alias(
            "most"
        )
        groups = self._groups.select(
            "group_id", *size_bounds, F.size("sizes").alias("members"), tokens_col
        )
        groups = (
            groups.withColumn("label", F.col("group_id"))
            if labels is None
            else groups.join(labels, "group_id")
        )
        return groups.withColumn("token", F.explode(tokens_col)).drop(tokens_col)

    def _candidates(self, labels: DataFrame | None = None) -> DataFrame:
        """Return pairs of groups with different labels where a probe token of one is indexed for the other."""
        entries = self._entries("entries", labels).select(
            "token", "label", "group_id", "least", "most"
        )
        entries = entries.toDF(
            "token", "other_label", "other_id", "other_least", "other_most"
        )
        # Join to distinct labels before groups to avoid a join explosion among groups with the same label.
        probes = self._entries("probes", labels).join(
            entries.select("token", "other_label").distinct(), "token"
        )
        candidates = probes.filter("label != other_label").join(
            entries, ["token", "other_label"]
        )
        in_range = (
            F.col("other_most") * self._threshold.denominator
            >= F.col("least") * self._threshold.numerator
        )
        return candidates.filter(
            in_range & (F.col("other_least") <= F.col("most"))
        ).select("group_id", "other_id")

    def _open(self, pairs: DataFrame, nodes_col: str) -> DataFrame:
        """Verify group pairs and return one edge per matching pair of nodes in ``nodes_col`` (set ids or roots)."""
        ordered_ids = F.least(*pairs.columns).alias("left_id"), F.greatest(
            *pairs.columns
        ).alias("right_id")
        groups = self._groups.select(
            "group_id",
            F.struct(F.col(nodes_col).alias("names"), "sizes", "union", "holds"),
        )
        group_pairs = pairs.select(*ordered_ids).distinct()
        for side in ("left", "right"):
            group_pairs = group_pairs.join(
                groups.toDF(f"{side}_id", side), f"{side}_id"
            )
        return map_batches(
            group_pairs.select("left", "right"),
            partial(_generate_edge_batches, self._threshold),
            _EDGES_SCHEMA,
        )


def drop_near_duplicates(
    documents: DataFrame,
    words: int = SHINGLE_WORDS,
    threshold: float = SIMILARITY_THRESHOLD,
) -> DataFrame:
    """Keep the document with the smallest id in each connected component of a :class:`JaccardJoin`."""
    return JaccardJoin(documents, words, threshold).representatives()


def _join_on_document_key(rows: DataFrame, metadata: DataFrame) -> DataFrame:
    """Join on ``doc_id`` (null-safe) and ``digest``, using keys that a window can reuse without another shuffle."""
    join_keys = {
        "has_id": F.isnotnull("doc_id"),
        "id_or_zero": F.zeroifnull(F.col("doc_id").cast("long")),
    }
    return rows.withColumns(join_keys).join(
        metadata.withColumns(join_keys).drop("doc_id"), [*join_keys, "digest"]
    )


def _extract_shingle_keys(words: int, block: pa.Table) -> tuple[np.ndarray, None]:
    return compute_shingle_sets(block["text"], words)[0], None


def _ceil_fraction(fraction: Fraction, sizes: np.ndarray) -> np.ndarray:
    return -(-sizes * fraction.numerator // fraction.denominator)


def _build_set_rows(
    words: int, threshold: Fraction, block: pa.Table, corpus: SharedKeys
):
    """Yield one row per document with its shingle count and, if it could match another, its set id.

    Each such set also gets one row with null document fields, holding its cell and shared tokens, rarest first.
    """
    hashes, offsets = compute_shingle_sets(block["text"], words)
    counts = corpus.counts(hashes)
    sizes = np.diff(offsets)
    shared_counts = np.diff(arrays.lengths_to_offsets(counts > 1)[offsets])
    set_ids, sets = [None] * len(block), {}
    for row in np.flatnonzero(
        shared_counts >= np.maximum(_ceil_fraction(threshold, sizes), 1)
    ):
        row_slice = slice(offsets[row], offsets[row + 1])
        set_ids[row] = set_id = xxhash.xxh3_128_digest(hashes[row_slice])
        if set_id not in sets:
            rarest_first = hashes[row_slice][
                np.argsort(counts[row_slice], kind="stable")
            ]
            sets[set_id] = _build_set_fields(
                int(sizes[row]), rarest_first[-shared_counts[row] :]
            )
    doc_columns = {
        "doc_id": block["doc_id"],
        "digest": block["digest"],
        "n_shingles": sizes,
        "set_id": set_ids,
    }
    yield doc_columns | dict.fromkeys(
        ("cell", "weight", "tokens"), pa.nulls(len(block))
    )
    set_columns = {
        name: [fields[name] for fields in sets.values()]
        for name in ("n_shingles", "cell", "weight", "tokens")
    }
    yield set_columns | {"set_id": list(sets)} | dict.fromkeys(
        ("doc_id", "digest"), pa.nulls(len(sets))
    )


def _build_set_fields(size: int, tokens: np.ndarray) -> dict:
    # Sets of very different sizes never share a cell, so one long text cannot inflate a large group's token union.
    cell = (
        xxhash.xxh3_64_intdigest(
            np.array([tokens.min(), tokens.max(), size.bit_length()], np.uint64)
        )
        >> 1
    )
    return {
        "n_shingles": size,
        "cell": cell,
        "weight": max(tokens.nbytes, _MIN_SET_BYTES),
        "tokens": tokens.tobytes(),
    }


def _build_groups(threshold: Fraction, shard: pa.Table):
    """Cluster the sets in each slice of a cell. The largest component forms one group, and the rest form another."""
    shard = shard.sort_by([("group", "ascending"), ("set_id", "ascending")])
    tokens, offsets = arrays.unpack_binary(shard["tokens"], np.int64)
    set_ids = shard["set_id"].to_numpy()
    sizes = shard["n_shingles"].to_numpy()
    token_sets = np.split(tokens, offsets[1:-1])
    # In a matching pair, the larger set's probe prefix overlaps the smaller set's shorter index prefix.
    overlap_ratios = {"probes": threshold, "entries": 2 * threshold / (1 + threshold)}
    prefix_lengths = {
        name: np.maximum(np.diff(offsets) - _ceil_fraction(ratio, sizes) + 1, 0)
        for name, ratio in overlap_ratios.items()
    }
    rows = []
    for start, end in pairwise(arrays.run_offsets(shard["group"].to_numpy())):
        group = TokenGroup.of_sets(sizes[start:end], token_sets[start:end])
        roots = group.roots(threshold)
        in_largest = roots == np.bincount(roots).argmax()
        for subset in filter(len, map(np.flatnonzero, (in_largest, ~in_largest))):
            members = start + subset
            ids = {
                "group_id": set_ids[members[0]],
                "set_ids": set_ids[members],
                "roots": set_ids[start + roots[subset]],
            }
            prefix_tokens = {
                name: np.unique(
                    tokens[arrays.expand_ranges(offsets[members], lengths[members])]
                )
                for name, lengths in prefix_lengths.items()
            }
            rows.append(ids | prefix_tokens | group.only(subset).fields())
    yield {name: [row[name] for row in rows] for name in rows[0]}


def _generate_edge_batches(threshold: Fraction, batch: pa.RecordBatch):
    edges = (
        edge
        for pair in batch.to_pylist()
        for edge in _find_group_pair_edges(threshold, **pair)
    )
    while edge_batch := list(islice(edges, _EDGE_BATCH_SIZE)):
        yield dict(
            zip(
                ("node", "neighbour", "intersection", "union"),
                zip(*edge_batch, strict=True),
                strict=True,
            )
        )


def _find_group_pair_edges(threshold: Fraction, left: dict, right: dict):
    left_idx, right_idx, overlaps = TokenGroup.from_fields(left).links(
        TokenGroup.from_fields(right), threshold
    )
    left_codes, right_codes = (
        np.unique(group["names"], return_inverse=True)[1] for group in (left, right)
    )
    unique_idx = np.unique(
        left_codes[left_idx] * len(right_codes) + right_codes[right_idx],
        return_index=True,
    )[1]
    for i, j, overlap in zip(
        left_idx[unique_idx],
        right_idx[unique_idx],
        overlaps[unique_idx].tolist(),
        strict=True,
    ):
        yield left["names"][i], right["names"][j], overlap, left["sizes"][i] + right[
            "sizes"
        ][j] - overlap
