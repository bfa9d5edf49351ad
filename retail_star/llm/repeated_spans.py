"""Exact substring deduplication (Lee et al. 2022) without a corpus-wide suffix array.

A *window* is a substring of ``width`` bytes within a document. The corpus is split into shards of about a megabyte.

1. Count the :mod:`anchors` in each shard. A window with a unique anchor cannot be a duplicate and is skipped.
2. Build a suffix array over each shard's remaining text. Adjacent suffixes with a common prefix of ``width`` bytes
   mark duplicate windows.
3. Emit windows whose anchor also occurs in other shards as sorted *runs*: an excerpt plus the suffix order of its
   windows. All runs for an anchor are shuffled to one task, which merges them by binary search.
4. Frequent anchors have too many runs for one task. To avoid skew, partition their runs by excerpt to drop exact
   duplicates, then repartition the rest by window hash and merge them in a second pass.

Hashes are only used for partitioning; window equality is always checked on the bytes. The texts are shuffled once,
and the whole job is a single Spark plan, so Spark can recompute the work of a lost executor.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    expr,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from retail_star.llm.anchors import MAX_BYTES, find_anchor_runs, window_hashes
from retail_star.llm.arrays import (
    offsets_from_lengths,
    byte_view,
    from_bytes,
    parent_indices,
    concat_ranges,
    find_run_offsets,
)
from retail_star.llm.corpus import deduplicate_by_id
from retail_star.llm.suffix_arrays import lcp_array, merge_runs, suffix_array
from retail_star.session import choose_task_count

WIDTH = 200
SHARD_BYTES = 1 << 20
RUNS_PER_MERGE = 1024

_SHARDS_PER_BUCKET = 4

_RESULT_SCHEMA = (
    "n_bytes bigint, spans array<struct<start: bigint, end: bigint>>, kept binary"
)
_COUNTS_SCHEMA = pa.schema(
    {"bucket": pa.int32(), "anchor": pa.int64(), "n_local": pa.int64()}
)

# Rows with a non-null ``end`` are confirmed duplicate spans. The rest are runs, to be merged in ``n_parts`` partitions.
_FINDINGS_SCHEMA = pa.schema(
    dict.fromkeys(["doc_id", "start", "end", "anchor", "n_parts"], pa.int64())
    | dict.fromkeys(["excerpt", "order"], pa.binary())
)


def remove_repeated_spans(
    docs: DataFrame,
    width: int = WIDTH,
    whole_characters: bool = False,
    shard_bytes: int = SHARD_BYTES,
    runs_per_merge: int = RUNS_PER_MERGE,
) -> DataFrame:
    """Replace ``text`` with ``n_bytes``, the maximal repeated ``spans`` and the ``kept`` bytes outside them.

    A byte of the UTF-8 text is removed if it is in a window that also occurs at another position, in any document,
    including overlapping positions. All occurrences are removed. With ``whole_characters``, spans are extended to
    character boundaries so that ``kept`` stays valid UTF-8. ``shard_bytes`` and ``runs_per_merge`` do not affect
    the result.

    Null text is treated as empty. Rows with a null ``doc_id`` are dropped and the rest are deduplicated by id
    (:func:`deduplicate_by_id`). Other columns pass through unless their name collides with a result column. Empty
    input gives empty output.
    """
    if not 2 <= width <= MAX_BYTES - shard_bytes:
        raise ValueError(
            f"The width must be at least 2, and with a shard must not exceed {MAX_BYTES} bytes."
        )
    spark = docs.sparkSession
    result_schema = StructType.fromDDL(_RESULT_SCHEMA)
    passthrough_cols = [
        f"`{name.replace('`', '``')}`"
        for name in docs.drop("text", *result_schema.names).columns
    ]
    texts = deduplicate_by_id(
        docs.select("doc_id", "text", struct(*passthrough_cols).alias("others"))
    )
    (n_bytes,) = texts.agg(zeroifnull(F.sum(octet_length("text")))).first()
    n_buckets = max(
        math.ceil(n_bytes / shard_bytes / _SHARDS_PER_BUCKET),
        spark.sparkContext.defaultParallelism,
    )
    bucket = pmod(xxhash64("doc_id"), lit(n_buckets)).cast("int").alias("bucket")
    n_tasks = choose_task_count(spark)

    def group_by_bucket(df: DataFrame):
        return df.repartition(n_tasks, "bucket").groupBy("bucket")

    def count_bucket(documents: pa.Table) -> pa.Table:
        return _count_anchors(
            documents["bucket"][0].as_py(), _iter_shards(documents, width, shard_bytes)
        )

    def sort_bucket(documents: pa.Table, anchor_counts: pa.Table) -> pa.Table:
        tables = (
            _sort_shard(shard, anchor_counts, runs_per_merge)
            for shard in _iter_shards(documents, width, shard_bytes)
        )
        return pa.concat_tables([_FINDINGS_SCHEMA.empty_table(), *tables])

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _merge_sorted(batches, width, runs_per_merge):
            yield from table.to_batches()

    def clean_bucket(documents: pa.Table, spans: pa.Table) -> pa.Table:
        return _remove_spans(documents.sort_by("doc_id"), spans, whole_characters)

    # Spark reuses one shuffle exchange for all three consumers of the bucketed texts.
    to_count, to_sort, to_clean = (
        group_by_bucket(texts.select("*", bucket)) for _ in range(3)
    )
    counts = to_count.applyInArrow(count_bucket, from_arrow_schema(_COUNTS_SCHEMA))
    schema = from_arrow_schema(_FINDINGS_SCHEMA)
    totals = counts.withColumn(
        "n_total", F.sum("n_local").over(Window.partitionBy("anchor"))
    ).where("n_total > 1")
    findings = to_sort.cogroup(group_by_bucket(totals.drop("n_local"))).applyInArrow(
        sort_bucket, schema
    )
    partition_key = expr(
        "CASE WHEN end IS NOT NULL THEN doc_id WHEN n_parts > 1 THEN xxhash64(excerpt) ELSE anchor END"
    )
    for _ in range(2):
        sorted_findings = findings.repartition(
            n_tasks, partition_key
        ).sortWithinPartitions("anchor", "excerpt", "order")
        findings = sorted_findings.mapInArrow(merge_partition, schema)
    spans = group_by_bucket(findings.select("doc_id", "start", "end", bucket))
    cleaned = to_clean.cogroup(spans).applyInArrow(
        clean_bucket, StructType([texts.schema["others"], *result_schema])
    )
    return cleaned.select("others.*", *result_schema.names)


@dataclass(frozen=True)
class _Excerpts:
    """Excerpts packed into one byte array, with their document offsets. Windows are identified by start position."""

    data: np.ndarray
    bounds: np.ndarray
    doc_ids: np.ndarray
    offsets: np.ndarray
    width: int

    @classmethod
    def of_runs(
        cls, runs: pa.Table, width: int
    ) -> tuple[_Excerpts, np.ndarray, np.ndarray]:
        """Unpack ``runs`` into excerpts, their windows in suffix order, and the run index of each window."""
        excerpts = cls(
            *byte_view(runs["excerpt"]),
            runs["doc_id"].to_numpy(),
            runs["start"].to_numpy(),
            width,
        )
        (order, order_bounds), dtype = byte_view(runs["order"]), np.min_scalar_type(
            width
        )
        run_idx = parent_indices(order_bounds // dtype.itemsize)
        return excerpts, excerpts.bounds[run_idx] + order.view(dtype), run_idx

    def spans(self, windows: np.ndarray) -> pa.Table:
        """Build span findings from duplicate windows, merging consecutive windows into one span."""
        mask = np.zeros(len(self.data) + 1, bool)
        mask[windows + 1] = True
        starts, stops = np.flatnonzero(mask[1:] != mask[:-1]).reshape(-1, 2).T
        doc_ids, offsets = self._locate(starts)
        return _build_findings_table(
            doc_id=doc_ids, start=offsets, end=offsets + stops - starts + self.width - 1
        )

    def runs(
        self,
        windows: np.ndarray,
        bounds: np.ndarray,
        anchors: np.ndarray,
        n_parts: np.ndarray,
    ) -> pa.Table:
        """Build run findings from ``windows`` split at ``bounds``. Each run must be from one excerpt, in suffix order."""
        starts = np.minimum.reduceat(windows, bounds[:-1])
        lengths = np.maximum.reduceat(windows, bounds[:-1]) + self.width - starts
        order = (windows - np.repeat(starts, np.diff(bounds))).astype(
            np.min_scalar_type(self.width)
        )
        doc_ids, offsets = self._locate(starts)
        return _build_findings_table(
            doc_id=doc_ids,
            start=offsets,
            anchor=anchors,
            n_parts=n_parts,
            excerpt=from_bytes(
                self.data[concat_ranges(starts, lengths)], offsets_from_lengths(lengths)
            ),
            order=from_bytes(order, bounds * order.itemsize),
        )

    def _locate(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        excerpt_idx = np.searchsorted(self.bounds, positions, "right") - 1
        return (
            self.doc_ids[excerpt_idx],
            self.offsets[excerpt_idx] + positions - self.bounds[excerpt_idx],
        )


def _build_findings_table(**columns: np.ndarray | pa.Array) -> pa.Table:
    null_columns = {
        field.name: pa.nulls(len(columns["doc_id"]), field.type)
        for field in _FINDINGS_SCHEMA
    }
    return pa.table(null_columns | columns, _FINDINGS_SCHEMA)


def _iter_shards(
    documents: pa.Table, width: int, shard_bytes: int
) -> Iterator[_Excerpts]:
    """Yield shards that overlap so that each window is in exactly one. A long document may span several shards."""
    sorted_docs = documents.select(["doc_id", "text"]).sort_by("doc_id")
    (data, bounds), doc_ids = (
        byte_view(sorted_docs["text"]),
        sorted_docs["doc_id"].to_numpy(),
    )
    for start in range(0, len(data) - width + 1, shard_bytes):
        shard_data = data[start : start + shard_bytes + width - 1]
        shard_bounds = np.clip(bounds - start, 0, len(shard_data))
        yield _Excerpts(
            shard_data,
            shard_bounds,
            doc_ids,
            (shard_bounds + start - bounds)[:-1],
            width,
        )


def _count_anchors(bucket: int, shards: Iterable[_Excerpts]) -> pa.Table:
    counts = [_COUNTS_SCHEMA.empty_table()]
    for shard in shards:
        anchors, n_local = np.unique_counts(
            find_anchor_runs(shard.data, shard.bounds, shard.width).anchors
        )
        counts.append(
            pa.table(
                [np.full(len(anchors), bucket, np.int32), anchors, n_local],
                schema=_COUNTS_SCHEMA,
            )
        )
    return pa.concat_tables(counts)


def _sort_shard(
    shard: _Excerpts, anchor_counts: pa.Table, runs_per_merge: int
) -> pa.Table:
    """Return the spans duplicated within the shard, plus runs of the distinct windows that may occur in other shards."""
    anchors, starts, counts = find_anchor_runs(shard.data, shard.bounds, shard.width)
    n_total = (
        anchor_counts["n_total"]
        .take(pc.index_in(anchors, anchor_counts["anchor"]))
        .fill_null(1)
        .to_numpy()
    )
    anchors, starts, counts, n_total = (
        values[n_total > 1] for values in (anchors, starts, counts, n_total)
    )
    _, inverse, n_local = np.unique(anchors, return_inverse=True, return_counts=True)
    is_shared = n_total > n_local[inverse]

    run_by_pos = np.full(len(shard.data), -1, np.int32)
    run_by_pos[concat_ranges(starts, counts)] = parent_indices(
        offsets_from_lengths(counts)
    )
    ends = starts + counts + shard.width - 1
    disjoint_starts = np.maximum(starts, np.concatenate([[0], ends])[:-1])
    positions = concat_ranges(disjoint_starts, ends - disjoint_starts)
    text = shard.data[positions]
    order = suffix_array(text)
    group_ids = np.cumsum(lcp_array(text, order, shard.width) < shard.width)

    is_window = run_by_pos[positions[order]] >= 0
    windows = positions[order[is_window]]
    group_bounds = find_run_offsets(group_ids[is_window])
    repeated = windows[np.repeat(np.diff(group_bounds) > 1, np.diff(group_bounds))]
    distinct = windows[group_bounds[:-1]]
    candidates = distinct[is_shared[run_by_pos[distinct]]]
    candidates = candidates[
        np.argsort(
            run_by_pos[candidates].astype(np.min_scalar_type(len(starts))), stable=True
        )
    ]
    bounds = find_run_offsets(run_by_pos[candidates])
    run_idx = run_by_pos[candidates[bounds[:-1]]]
    runs = shard.runs(
        candidates, bounds, anchors[run_idx], -(-n_total[run_idx] // runs_per_merge)
    )
    return pa.concat_tables([shard.spans(repeated), runs])


def _merge_sorted(
    batches: Iterable[pa.RecordBatch], width: int, runs_per_merge: int
) -> Iterator[pa.Table]:
    """Merge a stream of findings sorted by anchor, buffering only the distinct runs of the current anchor."""
    pending_runs = _FINDINGS_SCHEMA.empty_table()
    for batch in batches:
        findings = pa.table(batch).cast(_FINDINGS_SCHEMA)
        yield findings.filter(findings["end"].is_valid())
        new_runs = findings.filter(findings["end"].is_null())
        for start in range(0, len(new_runs), runs_per_merge):
            runs = pa.concat_tables(
                [pending_runs, new_runs.slice(start, runs_per_merge)]
            ).combine_chunks()
            equals_previous = [
                pc.equal(runs[name][1:], runs[name][:-1]).to_numpy()
                for name in ("excerpt", "order")
            ]
            is_duplicate = np.concatenate(
                [[False], np.logical_and(*equals_previous), [False]]
            )
            excerpts, windows, _ = _Excerpts.of_runs(
                runs.filter(is_duplicate[:-1] | is_duplicate[1:]), width
            )
            yield excerpts.spans(windows)
            runs = runs.filter(~is_duplicate[:-1])
            n_finished = find_run_offsets(runs["anchor"].to_numpy())[-2]
            yield from _merge_or_split_runs(runs[:n_finished], width)
            pending_runs = runs[n_finished:]
    yield from _merge_or_split_runs(pending_runs, width)


def _merge_or_split_runs(runs: pa.Table, width: int) -> Iterator[pa.Table]:
    """Merge the runs of rare anchors, and partition the runs of skewed anchors by window hash."""
    is_single_part = runs["n_parts"].to_numpy() == 1
    if len(mergeable_runs := runs.filter(is_single_part)):
        excerpts, windows, run_idx = _Excerpts.of_runs(mergeable_runs, width)
        yield excerpts.spans(
            merge_runs(
                excerpts.data,
                windows,
                run_idx,
                mergeable_runs["anchor"].to_numpy(),
                width,
            )
        )
    if len(skewed_runs := runs.filter(~is_single_part)):
        excerpts, windows, run_idx = _Excerpts.of_runs(skewed_runs, width)
        salt = (
            window_hashes(excerpts.data, width)[windows]
            % skewed_runs["n_parts"].to_numpy()[run_idx]
        )
        order = np.lexsort([salt, run_idx])
        salted_anchors = (skewed_runs["anchor"].to_numpy()[run_idx] ^ salt)[order]
        bounds = find_run_offsets(run_idx, salted_anchors)
        yield excerpts.runs(
            windows[order],
            bounds,
            salted_anchors[bounds[:-1]],
            np.ones(len(bounds) - 1, np.int64),
        )


def _remove_spans(
    documents: pa.Table, spans: pa.Table, whole_characters: bool
) -> pa.Table:
    data, bounds = byte_view(documents["text"])
    spans = spans.sort_by([("doc_id", "ascending"), ("start", "ascending")])
    doc_idx = np.searchsorted(
        documents["doc_id"].to_numpy(), spans["doc_id"].to_numpy()
    )
    starts = bounds[doc_idx] + spans["start"].to_numpy()
    ends = np.maximum.accumulate(bounds[doc_idx] + spans["end"].to_numpy())
    # Extend spans to character boundaries. A UTF-8 character has up to three continuation bytes (10xxxxxx).
    for _ in range(3 if whole_characters else 0):
        starts -= (data[starts] >> 6 == 0b10) & (starts > bounds[doc_idx])
        ends += (data.take(ends, mode="clip") >> 6 == 0b10) & (
            ends < bounds[doc_idx + 1]
        )
    group_bounds = find_run_offsets(doc_idx, np.cumsum(starts > np.roll(ends, 1)))
    doc_idx = doc_idx[group_bounds[:-1]]
    starts = starts[group_bounds[:-1]]
    ends = ends[group_bounds[1:] - 1]

    edges = np.concatenate([[0], np.column_stack([starts, ends]).ravel(), [len(data)]])
    keep_mask = np.repeat(np.arange(len(edges) - 1) % 2 == 0, np.diff(edges))
    span_bounds = np.searchsorted(doc_idx, np.arange(len(bounds)))
    merged_spans = pa.StructArray.from_arrays(
        [starts - bounds[doc_idx], ends - bounds[doc_idx]], ["start", "end"]
    )
    return pa.table(
        {
            "others": documents["others"],
            "n_bytes": np.diff(bounds),
            "spans": pa.ListArray.from_arrays(
                span_bounds.astype(np.int32), merged_spans
            ),
            "kept": from_bytes(
                data[keep_mask],
                bounds - offsets_from_lengths(ends - starts)[span_bounds],
            ),
        }
    )
