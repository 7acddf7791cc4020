"""Remove long substrings that occur earlier in the corpus, using run-length suffix indexes.

The corpus is too large to index on one machine, so it is partitioned by content: equal windows
have the same anchor, and the segments of each anchor are processed together.

1. Segments with a unique anchor can't contain duplicates, so they are never shuffled.
2. Identical segments are indexed once; all but the earliest are marked as duplicates in full.
3. The remaining segments are queried against an index of the earlier segments with the same
   anchor. A match is recorded wherever the matching statistics reach the window length.
4. The segments of a hot anchor (one with too many distinct segments, e.g. at the ends of a common
   line) are sorted by the context on one side of it, then on the other. Windows that can repeat
   only within a block of adjacent rows are trimmed off and matched there. This keeps one row per
   segment and makes most segments identical.
5. If an anchor is still hot, its segments are split again with longer anchors. The longest anchor
   is the window itself, so groups always become small. These short segments are split without a
   shuffle, which avoids a skewed join on a hot anchor.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    get,
    greatest,
    inline,
    isnull,
    least,
    lit,
    sequence,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
    zip_with,
)

from weftmart.llm.anchors import segment_context, anchor_segments
from weftmart.llm.frames import stored_steps
from weftmart.llm.run_index import RunLengthIndex
from weftmart.llm.workers import SLICE_BYTES, slice_by_size, encode_utf8
from weftmart.operators.joins import lookup, salted_lookup
from weftmart.session import get_shuffle_partitions
from weftmart.sources.scratch import checkpoint, materialize, materialized

MIN_REPEAT_BYTES = 100

# An anchor with more distinct segments than this is considered hot and is split.
MAX_GROUP_SEGMENTS = 64

# Long documents are split into overlapping chunks ("stretches") of this many windows.
STRETCH_WINDOWS = 1 << 16

# ``variant`` distinguishes different texts with the same id; ``origin`` is a byte offset.
_DOCUMENT_KEY = ["doc_id", "variant"]
_POSITION_KEY = [*_DOCUMENT_KEY, "origin"]
_SEGMENT_COLUMNS = ["anchor", "start", "windows"]


def remove_duplicate_substrings(
    docs: DataFrame, window: int = MIN_REPEAT_BYTES
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, the ``removed`` byte spans and the ``kept`` bytes per row.

    A byte of the UTF-8 text is removed if it lies in a substring of ``window`` bytes that also
    starts in a document with a smaller id, or earlier in the same one. Spans are maximal and
    end-exclusive. They may split a multi-byte character, so ``kept`` is binary. Null ids sort first.
    Duplicate rows count as one document and get the same result; different texts with the same id
    are ordered by hash. Null text is treated as empty, and text shorter than the window is kept
    unchanged. Other columns are ignored, and empty input produces empty output.
    """
    if window < 1:
        raise ValueError("a repeat must be at least one byte long")
    texts = docs.select(
        col("doc_id").cast("bigint"), encode_utf8("text").alias("bytes")
    )
    texts = texts.withColumn("variant", F.hash("bytes"))
    with stored_steps(docs.sparkSession):
        matches = reduce(
            DataFrame.unionByName,
            _find_duplicate_spans(_split_into_chunks(texts, window), window),
        )
        spans = checkpoint(_merged(matches))
    empty_array = array().cast("array<int>")
    starts = coalesce("starts", empty_array)
    ends = coalesce("ends", empty_array)
    kept_slices = zip_with(
        array_prepend(ends, 0),
        array_append(starts, F.length("bytes")),
        lambda start, end: _slice_bytes(start, end - start).cast("string"),
    )
    return lookup(texts, spans, _DOCUMENT_KEY).select(
        "doc_id",
        F.length("bytes").cast("bigint").alias("n_bytes"),
        arrays_zip(starts.alias("start"), ends.alias("end")).alias("removed"),
        array_join(kept_slices, "").cast("binary").alias("kept"),
    )


def _slice_bytes(start: Column, length: Column | int) -> Column:
    return substring("bytes", start + 1, length)


def _split_into_chunks(texts: DataFrame, window: int) -> DataFrame:
    chunk_offsets = sequence(lit(0), F.length("bytes") - window, lit(STRETCH_WINDOWS))
    return (
        texts.filter(F.length("bytes") >= window)
        .withColumn("origin", explode(chunk_offsets))
        .withColumn("bytes", _slice_bytes(col("origin"), STRETCH_WINDOWS + window - 1))
    )


def _find_duplicate_spans(stretches: DataFrame, window: int) -> Iterator[DataFrame]:
    """Yield DataFrames of document key, ``start`` and ``end`` that cover all duplicate windows."""
    anchor_lengths = sorted({(window + 2) // 3, (4 * window + 4) // 5, window})
    for anchor_length in anchor_lengths:
        segment_fn = (
            _find_candidate_segments
            if anchor_length == anchor_lengths[0]
            else _all_segments
        )
        distinct, duplicate_spans = _deduplicate_segments(
            segment_fn(stretches, window, anchor_length)
        )
        yield duplicate_spans

        # With full-window anchors, distinct windows share an anchor only on a hash collision.
        is_hot = (col("count") > MAX_GROUP_SEGMENTS) & lit(anchor_length < window)
        hot_anchors = materialize(distinct.groupBy("anchor").count().filter(is_hot))
        with_counts = salted_lookup(
            distinct, hot_anchors, ["anchor"], struct(*_POSITION_KEY)
        )
        yield materialize(
            _find_matches_by_anchor(with_counts.filter(isnull("count")), window)
        )
        if hot_anchors.isEmpty():
            return
        stretches = materialize(with_counts.dropna(subset="count").drop("count"))

        stretches, prefixes = _trim_segments(
            stretches, window, anchor_length, backwards=True
        )
        stretches, suffixes = _trim_segments(
            stretches, window, anchor_length, backwards=False
        )
        yield materialize(_find_matches_by_anchor(prefixes.union(suffixes), window))
        stretches, duplicate_spans = _deduplicate_segments(stretches)
        yield duplicate_spans


def _deduplicate_segments(segments: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the first occurrence of each distinct segment, and the spans of its duplicates."""
    earliest = F.min(struct(*_POSITION_KEY)).alias("place")
    distinct = materialize(
        segments.groupBy("anchor", "bytes")
        .agg(earliest)
        .select("anchor", "bytes", "place.*")
    )
    spans = segments.select(
        *_POSITION_KEY, (col("origin") + F.length("bytes")).alias("end")
    )
    duplicate_spans = lookup(
        spans, distinct.select(*_POSITION_KEY), _POSITION_KEY, "left_anti"
    )
    return distinct, duplicate_spans.withColumnRenamed("origin", "start")


@materialized
def _assign_context_blocks(
    segments: DataFrame, anchor_length: int, backwards: bool
) -> DataFrame:
    """Add the ``context`` on one side of the anchor and a ``block`` id in anchor, context order."""
    context = segment_context("bytes", anchor_length, backwards)
    with_context = materialize(segments.withColumn("context", context))
    block = expr(f"monotonically_increasing_id() DIV {MAX_GROUP_SEGMENTS}")
    return with_context.orderBy("anchor", "context", *_POSITION_KEY).withColumn(
        "block", block
    )


def _trim_segments(
    segments: DataFrame, window: int, anchor_length: int, backwards: bool
) -> tuple[DataFrame, DataFrame]:
    """Trim windows that can't occur in another block; return the remainders and the trimmed parts.

    Segments that share a window have the same context as far as that window extends, as do all
    segments sorted between them. If they are in different blocks, that includes a boundary row of
    each block. A trimmed part's new anchor is derived from its context, up to the first byte by
    which it has diverged from both boundary rows.
    """
    sort_key = struct("anchor", "context")
    block_window = Window.partitionBy("block")
    bounds = {
        "lowest": F.min(sort_key).over(block_window),
        "highest": F.max(sort_key).over(block_window),
    }
    with_prefix_length = materialize(
        _assign_context_blocks(segments, anchor_length, backwards)
        .withColumns(bounds)
        .withColumn(
            "shared",
            greatest(*(_common_prefix_length(col(bound), window) for bound in bounds)),
        )
        .drop(*bounds)
    )

    def slice_segments(anchor: Column, start: Column, n_windows: Column) -> DataFrame:
        return with_prefix_length.filter(n_windows > 0).select(
            *_DOCUMENT_KEY,
            (col("origin") + start).alias("origin"),
            anchor.alias("anchor"),
            _slice_bytes(start, n_windows + window - 1).alias("bytes"),
        )

    n_windows = F.length("bytes") - window + 1
    n_trimmed = least(F.length("context") - col("shared"), n_windows)
    keep_start, trim_start = (
        (n_trimmed, lit(0)) if backwards else (lit(0), n_windows - n_trimmed)
    )
    new_anchor = xxhash64(
        "anchor", lit(backwards), substring("context", 1, col("shared") + 1)
    )
    return slice_segments(
        col("anchor"), keep_start, n_windows - n_trimmed
    ), slice_segments(new_anchor, trim_start, n_trimmed)


def _common_prefix_length(other: Column, window: int) -> Column:
    """Binary-search the common prefix length of two contexts; return -1 if the anchors differ."""

    def extend_prefix(acc: Column, step: Column) -> Column:
        prefix, other_prefix = (
            substring(x, 1, acc + step) for x in ("context", other["context"])
        )
        return when(prefix == other_prefix, F.length(prefix)).otherwise(acc)

    steps = lit([1 << bit for bit in reversed(range(window.bit_length()))])
    prefix_length = aggregate(steps, lit(0), extend_prefix)
    return when(other["anchor"] == col("anchor"), prefix_length).otherwise(-1)


@materialized
def _locate_candidate_segments(
    keyed: DataFrame, window: int, anchor_length: int
) -> DataFrame:
    """Return, per ``stretch``, the locations of the ``segments`` whose anchor is not unique."""
    segmented = keyed.select(
        "stretch", anchor_segments("bytes", window, anchor_length).alias("cuts")
    )
    segments = materialize(segmented.select("stretch", "cuts.*")).select(
        "stretch", inline(arrays_zip(*_SEGMENT_COLUMNS))
    )
    repeated_anchors = materialize(
        segments.groupBy("anchor").count().filter("count > 1").drop("count")
    )
    return (
        salted_lookup(
            segments,
            repeated_anchors,
            ["anchor"],
            struct("stretch", "start"),
            how="inner",
        )
        .groupBy("stretch")
        .agg(collect_set(struct(*_SEGMENT_COLUMNS)).alias("segments"))
    )


@materialized
def _find_candidate_segments(
    stretches: DataFrame, window: int, anchor_length: int
) -> DataFrame:
    """Return the position, ``anchor`` and ``bytes`` of segments whose anchor is not unique."""
    keyed = stretches.withColumn("stretch", xxhash64(*_POSITION_KEY))
    return _explode_segments(
        keyed.join(_locate_candidate_segments(keyed, window, anchor_length), "stretch"),
        window,
    )


@materialized
def _all_segments(stretches: DataFrame, window: int, anchor_length: int) -> DataFrame:
    """Return the position, ``anchor`` and ``bytes`` of every segment, without a shuffle."""
    segmented = stretches.withColumn(
        "cuts", anchor_segments("bytes", window, anchor_length)
    )
    arrays = segmented.select(*_POSITION_KEY, "bytes", "cuts.*")
    return _explode_segments(
        arrays.withColumn("segments", arrays_zip(*_SEGMENT_COLUMNS)), window
    )


def _explode_segments(stretches: DataFrame, window: int) -> DataFrame:
    """Explode each chunk's ``segments`` array into one row per segment."""
    return stretches.select(*_POSITION_KEY, "bytes", inline("segments")).select(
        *_DOCUMENT_KEY,
        (col("origin") + col("start")).alias("origin"),
        "anchor",
        _slice_bytes(col("start"), col("windows") + window - 1).alias("bytes"),
    )


def _find_matches_by_anchor(segments: DataFrame, window: int) -> DataFrame:
    def match_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = batch["segments"]
            sizes = pc.list_value_length(groups).to_numpy()
            for group_slice in slice_by_size(
                sizes * np.log2(sizes) * window, SLICE_BYTES
            ):
                yield _find_long_matches(groups[group_slice], window)

    return (
        segments.repartition(get_shuffle_partitions(segments.sparkSession), "anchor")
        .groupBy("anchor")
        .agg(
            sort_array(collect_list(struct(*_POSITION_KEY, "bytes"))).alias("segments")
        )
        .filter("size(segments) > 1")
        .mapInArrow(match_batches, "doc_id bigint, variant int, start int, end int")
    )


def _find_long_matches(groups: pa.ListArray, window: int) -> pa.RecordBatch:
    """Match each segment against all earlier segments in its group.

    Each group is halved recursively; every first half is indexed and queried with its second half.
    """
    segments = groups.flatten()
    sizes = pc.list_value_length(groups).to_numpy()
    group_start = np.repeat(np.cumsum(sizes) - sizes, sizes)
    group_size = np.repeat(sizes, sizes)
    rank = np.arange(len(segments)) - group_start
    half_sizes = 1 << np.arange(int(sizes.max() - 1).bit_length())[:, None]
    midpoint = (rank | half_sizes) & -half_sizes
    level, segment_idx = np.nonzero(midpoint < group_size)
    collection = (group_start + midpoint)[level, segment_idx]
    order = np.argsort(collection, kind="stable")
    segment_idx = segment_idx[order]
    collection = collection[order]
    is_query = segment_idx >= collection

    texts = segments.field("bytes")
    index = RunLengthIndex(texts.take(segment_idx[~is_query]), collection[~is_query])
    lengths = index.matching_statistics(
        texts.take(segment_idx[is_query]), collection[is_query]
    )
    # Skip matches that are a suffix of the previous match, since they cover no new bytes.
    pattern, offset = np.nonzero(
        (lengths >= window) & (np.diff(lengths, prepend=0) >= 0)
    )
    matched = segments.take(segment_idx[is_query][pattern])
    starts = matched.field("origin").to_numpy() + offset.astype(np.int32)
    key_columns = {name: matched.field(name) for name in _DOCUMENT_KEY}
    return pa.record_batch(
        {**key_columns, "start": starts, "end": starts + lengths[pattern, offset]}
    )


def _merged(matches: DataFrame) -> DataFrame:
    """Merge each document's matches, pre-aggregating by chunk because there may be many."""
    chunk_id = expr(f"start DIV {STRETCH_WINDOWS}").alias("stretch")
    spans = arrays_zip(col("starts").alias("start"), col("ends").alias("end"))
    return _merge_spans(
        _merge_spans(matches, chunk_id).select(*_DOCUMENT_KEY, inline(spans))
    )


def _merge_spans(spans: DataFrame, *extra_keys: Column) -> DataFrame:
    """Merge each group's overlapping or adjacent spans into ``starts`` and ``ends`` arrays.

    With starts and ends sorted separately, a gap occurs wherever a start exceeds the previous end.
    """
    starts, ends = col("lows"), col("highs")
    merged_starts = F.filter(
        starts, lambda start, i: coalesce(start > get(ends, i - 1), lit(True))
    )
    merged_ends = F.filter(
        ends, lambda end, i: coalesce(end < get(starts, i + 1), lit(True))
    )
    return (
        spans.groupBy(*_DOCUMENT_KEY, *extra_keys)
        .agg(collect_set(struct("start", "end")).alias("spans"))
        .withColumns(
            {"lows": sort_array("spans.start"), "highs": sort_array("spans.end")}
        )
        .select(
            *_DOCUMENT_KEY, merged_starts.alias("starts"), merged_ends.alias("ends")
        )
    )
