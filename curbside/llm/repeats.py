"""Exact substring deduplication: remove long substrings seen in earlier documents, using run-length indexes.

A *window* is a substring of ``min_bytes`` bytes. A corpus does not fit in a single index, so identical
windows are co-located first:

1. Each window has an anchor, a content-defined substring. The *owner* of an anchor is the minimum
   id of the documents that contain it. Windows whose anchor occurs in no other document are skipped.
2. Consecutive windows with the same owner form a passage, and passages are grouped by owner. Identical
   windows always land in the same group, so groups are highly repetitive.
3. Within each group, passages from later documents are matched against an index of earlier ones.
4. A group too large for one task is split into slices. Windows with no earlier match in their slice go
   through a second pass with the full window as the anchor, which shows nearly all of them to be unique.
5. Windows that were sliced in both passes and are still unmatched fall back to a join on the window bytes.

Hashes are only used to select candidates. Every match is verified on the actual bytes.
"""

from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbside.llm import arrays
from curbside.llm.anchors import Anchors
from curbside.llm.blocks import assign_shards, with_shared_keys
from curbside.llm.run_index import RunLengthIndex, StringBatch
from curbside.llm.tables import select_keyed_texts, text_bytes, text_digest
from curbside.llm.tallies import SharedKeys
from curbside.llm.tasks import make_arrow_udf, map_groups, workspace
from curbside.llm.words import is_continuation_byte
from curbside.sources.scratch import stage

MIN_REPEAT_BYTES = 50
SLICE_BYTES = 1 << 18

_POSITION_SCHEMA = "doc_id long, digest long, start long"


def find_repeated_spans(
    documents: DataFrame,
    min_bytes: int = MIN_REPEAT_BYTES,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Return each ``doc_id, text`` row as a ``document`` struct, along with its repeated ``spans``.

    Each span is the ``start`` and ``end`` of a maximal byte range covered by windows that also occur
    in a document with a smaller id.

    Null text is treated as empty. Rows with the same id are not deduplicated against each other, and
    rows with a null id are excluded from matching. ``slice_bytes`` does not affect the result.
    """
    with workspace(documents.sparkSession) as materialize:
        spans_df = materialize(
            _merge_overlapping_runs(
                _find_repeated_runs(documents, min_bytes, slice_bytes)
            )
        )
    keyed_df = documents.select(
        "doc_id", text_digest().alias("digest"), F.struct("*").alias("document")
    )
    spans = F.coalesce(F.arrays_zip("start", "end"), F.array())
    return keyed_df.join(spans_df, ["doc_id", "digest"], "left").select(
        "document", spans.alias("spans")
    )


def remove_spans(
    text: Column | str, spans: Column | str, whole_characters: bool = False
) -> Column:
    """Return the text's bytes with ``spans`` removed. ``whole_characters`` preserves partially covered characters."""
    return make_arrow_udf(partial(_remove_spans_batch, whole_characters), "binary")(
        text_bytes(text), spans
    )


def remove_repeats(
    documents: DataFrame, min_bytes: int = MIN_REPEAT_BYTES
) -> DataFrame:
    """Remove repeated spans from ``text`` and drop fully duplicated documents, keeping all input columns.

    Multi-byte characters are never split. Texts without repeats, including null and empty ones, are unchanged.
    """
    first_span = F.get("spans", 0)
    is_fully_repeated = (first_span["end"] - first_span["start"]).eqNullSafe(
        F.length(text_bytes("document.text"))
    )
    deduped_text = remove_spans("document.text", "spans", whole_characters=True).cast(
        "string"
    )
    deduped_doc = F.col("document").withField(
        "text", F.when(F.isnotnull("document.text"), deduped_text)
    )
    return (
        find_repeated_spans(documents, min_bytes)
        .filter(~is_fully_repeated)
        .select(deduped_doc.alias("row"))
        .select("row.*")
    )


def _find_repeated_runs(
    documents: DataFrame, width: int, slice_bytes: int
) -> DataFrame:
    """Return ``doc_id, digest, start, end`` for each run of repeated windows. Runs may overlap."""
    # Split long texts across tasks. Chunks overlap by width - 1 bytes so that no window is missed.
    step = max(slice_bytes // 4, 1)
    unresolved_df = (
        select_keyed_texts(documents)
        .filter(F.isnotnull("doc_id") & (F.length("text") >= width))
        .withColumn(
            "start",
            F.explode(F.sequence(F.lit(0), F.length("text") - width, F.lit(step))),
        )
        .withColumn("text", F.substring("text", F.col("start") + 1, step + width - 1))
    )
    matched_dfs = []
    for anchors in (Anchors.sparse(width), Anchors(width, choices=1)):
        runs_df = _match_by_owner(unresolved_df, anchors, slice_bytes)
        matched_dfs.append(runs_df.filter(F.isnull("text")).drop("text"))
        unresolved_df = runs_df.filter(F.isnotnull("text")).drop("end")
        if unresolved_df.isEmpty():
            break
    else:
        matched_dfs.append(_match_by_window(unresolved_df, width))
    return reduce(DataFrame.union, matched_dfs)


def _match_by_owner(
    chunks_df: DataFrame, anchors: Anchors, slice_bytes: int
) -> DataFrame:
    schema = f"{_POSITION_SCHEMA}, text binary, owner long, weight long"
    passages_df = with_shared_keys(
        chunks_df,
        partial(_extract_anchor_keys, anchors),
        partial(_passages, anchors),
        schema,
        anchors.spacing,
    )
    sharded_df = assign_shards(
        stage(passages_df),
        "owner",
        F.xxhash64("doc_id", "digest", "start"),
        slice_bytes,
    )
    match_shard = partial(_match_groups, anchors.width)
    return stage(
        map_groups(
            sharded_df,
            ["shard"],
            match_shard,
            f"{_POSITION_SCHEMA}, end long, text binary",
        )
    )


def _match_by_window(chunks_df: DataFrame, width: int) -> DataFrame:
    window_offset = F.explode(F.sequence(F.lit(0), F.length("text") - width))
    windows_df = chunks_df.withColumn("inside", window_offset).selectExpr(
        "doc_id",
        "digest",
        "start + inside AS start",
        f"substring(text, inside + 1, {width}) AS window",
    )
    first_seen_df = stage(
        windows_df.groupBy("window").agg(F.min("doc_id").alias("first"))
    )
    duplicates_df = windows_df.join(first_seen_df, "window").filter("doc_id > first")
    return duplicates_df.select(
        "doc_id", "digest", "start", (F.col("start") + width).alias("end")
    )


def _merge_overlapping_runs(runs_df: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent runs, returning one row per text with ``start`` and ``end`` arrays."""
    sorted_bounds = (
        F.sort_array(F.collect_list(name)).alias(f"{name}s")
        for name in ("start", "end")
    )
    # With starts and ends sorted independently, a new interval begins wherever a start exceeds the previous end.
    return (
        runs_df.groupBy("doc_id", "digest")
        .agg(*sorted_bounds)
        .selectExpr(
            "doc_id",
            "digest",
            "filter(starts, (start, n) -> n = 0 OR start > get(ends, n - 1)) AS start",
            "filter(ends, (end, n) -> n = size(ends) - 1 OR end < get(starts, n + 1)) AS end",
        )
    )


def _extract_anchor_keys(
    anchors: Anchors, block: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    rows, _, _, hashes = anchors.runs(*arrays.unpack_binary(block["text"]))
    return hashes, block["doc_id"].to_numpy()[rows]


def _passages(anchors: Anchors, block: pa.Table, corpus: SharedKeys):
    data, offsets = arrays.unpack_binary(block["text"])
    rows, starts, ends, hashes = anchors.runs(data, offsets)
    shared_idx, owners = corpus.owners(hashes)
    passage_offsets = arrays.run_offsets(
        owners, rows[shared_idx], shared_idx - np.arange(len(shared_idx))
    )
    first = shared_idx[passage_offsets[:-1]]
    last = shared_idx[passage_offsets[1:] - 1]
    sizes = ends[last] - starts[first] + anchors.width - 1
    text = arrays.pack_binary(*arrays.gather_slices(data, starts[first], sizes))
    yield _to_document_positions(block, offsets, starts[first]) | {
        "text": text,
        "owner": owners[passage_offsets[:-1]],
        "weight": sizes,
    }


def _match_groups(width: int, shard: pa.Table):
    """Yield runs of repeated windows with null text, then unresolved runs from sliced groups with their text."""
    shard = shard.sort_by([("group", "ascending"), ("doc_id", "ascending")])
    data, offsets = arrays.unpack_binary(shard["text"])
    is_window_start = np.ones(len(data), bool)
    is_window_start[
        arrays.expand_ranges(offsets[1:] - width + 1, np.full(len(shard), width - 1))
    ] = False
    is_unseen = _find_unseen_windows(
        data,
        offsets,
        is_window_start,
        shard["group"].to_numpy(),
        shard["doc_id"].to_numpy(),
        width,
    )

    is_unresolved = is_unseen & np.repeat(shard["sliced"].to_numpy(), np.diff(offsets))
    for mask in (is_window_start & ~is_unseen, is_unresolved):
        starts, sizes, _ = _windows_to_byte_ranges(mask, offsets, width)
        positions = _to_document_positions(shard, offsets, starts)
        text = (
            arrays.pack_binary(*arrays.gather_slices(data, starts, sizes))
            if mask is is_unresolved
            else pa.nulls(len(starts))
        )
        yield positions | {"end": positions["start"] + sizes, "text": text}


def _find_unseen_windows(
    data, offsets, is_window_start, groups, doc_ids, width: int
) -> np.ndarray:
    """Return a mask of the windows that occur in no earlier document of the same group.

    The first pass matches every document against the earliest in its group. Remaining candidates are matched
    as in a bottom-up merge: adjacent documents, then adjacent pairs, and so on, indexing the earlier segment.
    Matched windows are dropped from both index and queries, as an earlier copy covers them, so each pass shrinks.
    """
    is_unseen = is_window_start.copy()
    is_candidate = is_window_start
    segment_ids = np.cumsum(arrays.run_start_mask(groups, doc_ids))
    is_first_pass = True
    while True:
        starts, sizes, passage_idx = _windows_to_byte_ranges(
            is_candidate & is_unseen, offsets, width
        )
        dense_segment_ids = np.cumsum(arrays.run_start_mask(segment_ids[passage_idx]))
        rank = dense_segment_ids - np.maximum.accumulate(
            dense_segment_ids * arrays.run_start_mask(groups[passage_idx])
        )
        pair_ids, is_query = np.divmod(
            np.minimum(rank, 1) if is_first_pass else rank, 2
        )
        if not is_query.any():
            return is_unseen
        collection_ids = np.cumsum(arrays.run_start_mask(groups[passage_idx], pair_ids))
        query_idx = np.flatnonzero(is_query)
        ref_idx = np.flatnonzero(
            (is_query == 0) & np.isin(collection_ids, collection_ids[query_idx])
        )
        refs, queries = (
            StringBatch(
                *arrays.gather_slices(data, starts[idx], sizes[idx]),
                collection_ids[idx],
            )
            for idx in (ref_idx, query_idx)
        )
        match_lengths = RunLengthIndex(refs).matching_statistics(queries, width)
        query_positions = arrays.expand_ranges(starts[query_idx], sizes[query_idx])
        is_unseen[query_positions[match_lengths == width]] = False
        if is_first_pass:
            is_candidate = _duplicate_hash_mask(
                data, query_positions[is_unseen[query_positions]], width
            )
            is_first_pass = False
        else:
            segment_ids[passage_idx] = collection_ids


def _duplicate_hash_mask(
    data: np.ndarray, window_starts: np.ndarray, width: int
) -> np.ndarray:
    """Return a mask of the given windows whose hash is not unique among them. Only these can be part of a match."""
    _, inverse, counts = np.unique(
        arrays.substring_hashes(data, window_starts, width),
        return_inverse=True,
        return_counts=True,
    )
    mask = np.zeros(len(data), bool)
    mask[window_starts[counts[inverse] > 1]] = True
    return mask


def _windows_to_byte_ranges(
    mask: np.ndarray, offsets: np.ndarray, width: int
) -> np.ndarray:
    """Return a three-row array with the start, byte length and passage index of each run of windows in ``mask``."""
    starts, ends = arrays.find_masked_runs(mask, offsets)
    return np.array(
        [
            starts,
            ends - starts + width - 1,
            np.searchsorted(offsets, starts, "right") - 1,
        ]
    )


def _to_document_positions(
    table: pa.Table, offsets: np.ndarray, positions: np.ndarray
) -> dict:
    """Map positions in the flattened text of ``table`` to document keys and byte offsets within those documents."""
    row_idx = np.searchsorted(offsets, positions, "right") - 1
    start = table["start"].to_numpy()[row_idx] + positions - offsets[row_idx]
    return {
        "doc_id": table["doc_id"].take(row_idx),
        "digest": table["digest"].take(row_idx),
        "start": start,
    }


def _remove_spans_batch(
    whole_characters: bool, texts: pa.Array, spans: pa.Array
) -> pa.Array:
    data, offsets = arrays.unpack_binary(texts)
    starts, ends = (field.to_numpy() for field in spans.flatten().flatten())
    rows = spans.value_parent_indices().to_numpy()
    starts = starts + offsets[rows]
    ends = ends + offsets[rows]
    if whole_characters:
        is_continuation = np.append(is_continuation_byte(data), False)
        for _ in range(3):
            starts = starts + is_continuation[starts]
            ends = ends - is_continuation[ends]
    sizes = np.maximum(ends - starts, 0)
    cumulative_removed = arrays.lengths_to_offsets(
        np.bincount(rows, sizes, len(texts)).astype(np.int64)
    )
    return arrays.pack_binary(
        np.delete(data, arrays.expand_ranges(starts, sizes)),
        offsets - cumulative_removed,
    )
