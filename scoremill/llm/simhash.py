"""Near-duplicate detection using SimHash fingerprints (Charikar, 2002) and BK-tree search.

Fingerprints within a small Hamming distance agree on whole blocks of bits, so they are sharded by
those blocks and only compared within a shard. Each shard is indexed as one BK-tree and searched
locally. An oversized shard is split into several bounded-size trees, which are broadcast to its
other slices if small enough and shuffled otherwise. No process ever holds all fingerprints.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col

from scoremill.functions.sql import aggregate, select
from scoremill.llm import bk_tree
from scoremill.llm.components import connected_components, update_component_labels
from scoremill.llm.groups import row_hash, salt, with_group_stats
from scoremill.llm.texts import lengths_to_offsets, column, map_texts
from scoremill.operators.lookup import LookupTable
from scoremill.sources.scratch import checkpoint, stage_as_parquet

_HASH_SEED = 42
_SHINGLES_AT_ONCE, _TREES_AT_ONCE = 1 << 16, 256


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute a text's SimHash: the bits set in more than half of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace, with A-Z lowercased. A text with fewer words than a shingle
    is treated as one shingle, and a text with no words has fingerprint 0.
    """
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED)), ">u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_AT_ONCE):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_AT_ONCE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint32)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), signed=True
    )


def find_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
    tree_size: int = 2048,
) -> DataFrame:
    """Cluster near-duplicate documents into connected components.

    Returns ``doc_id``, ``row_hash``, a signed ``fingerprint``, ``component_id`` and ``is_first``
    for each row. Fingerprints are connected if their Hamming distance is at most ``max_distance``.
    ``component_id`` is the lowest ID in the row's component, including its own, and is null only if
    all those IDs are null. ``is_first`` marks one document per component, even if several share
    the lowest ID.

    Null, empty and blank texts have fingerprint 0 and are matched like any other. Texts are never
    truncated, duplicate rows get the same result, and empty input produces empty output.
    ``tree_size`` limits the work per task and does not affect the result. Other columns are
    ignored, regardless of their names.
    """

    def fingerprint_batch(texts: pa.Array) -> dict:
        encoded_texts = texts.cast(pa.binary()).to_pylist()
        return {
            "fingerprint": [fingerprint(text, shingle_words) for text in encoded_texts]
        }

    rows = documents.select(
        column(id_column).cast("long"),
        row_hash(id_column, text_column),
        column(text_column),
    ).toDF("doc_id", "row_hash", "text")
    rows = map_texts(
        rows, fingerprint_batch, "fingerprint long", keep=["doc_id", "row_hash"]
    )
    rows = stage_as_parquet(
        rows.withColumn("slice", salt(rows, "row_hash")), "fingerprints"
    )
    fingerprints = stage_as_parquet(
        rows.select("fingerprint").distinct(), "distinct-fingerprints"
    )
    roots = connected_components(
        find_spanning_edges(fingerprints, max_distance, tree_size)
    )

    first_row_sql = "min(struct(isnull(doc_id) AS lacks_id, doc_id, row_hash))"
    slices = aggregate(rows.groupBy("fingerprint", "slice"), first_row=first_row_sql)
    slices = slices.join(
        roots.toDF("fingerprint", "root").hint("merge"), "fingerprint", "left"
    )
    slices = slices.withColumn("root", coalesce("root", "fingerprint"))
    slices = with_group_stats(slices, ["root"], "first_row")
    return select(
        rows.join(slices.hint("merge"), ["fingerprint", "slice"]),
        *("doc_id", "row_hash", "fingerprint"),
        component_id="group_first.doc_id",
        is_first="row_hash = group_first.row_hash",
    )


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int, tree_size: int
) -> DataFrame:
    """Return edges between distinct fingerprints that preserve the full graph's components."""
    masks = ", ".join(
        f"{mask}L" for mask in build_shard_masks(fingerprints.count(), max_distance)
    )
    sharded = select(fingerprints, "fingerprint", mask=f"explode(array({masks}))")
    sharded = select(sharded, "fingerprint", shard="xxhash64(mask, fingerprint & mask)")
    sharded = with_group_stats(sharded, ["shard"], "fingerprint").filter(
        "group_size > 1"
    )
    n_slices = f"ceil(group_size / {tree_size})"
    sharded = select(
        sharded,
        "shard",
        "fingerprint",
        slices=n_slices,
        slice=f"pmod(hash(fingerprint), {n_slices})",
    )
    nodes_sql = "sort_array(collect_list(fingerprint))"
    grouped = aggregate(sharded.groupBy("shard", "slices", "slice"), nodes=nodes_sql)
    trees = checkpoint(
        grouped.mapInArrow(
            _build_bk_trees, f"{grouped.schema.toDDL()}, steps array<int>"
        )
    )

    # Each slice probes its own tree and the trees of earlier slices in the same shard.
    tree_lookup = LookupTable(trees.filter("slice < slices - 1"), ["shard", "slice"])
    probes = select(
        trees.filter("slice > 0"),
        "shard",
        slice="explode(sequence(0, slice - 1))",
        probes="nodes",
    )
    n_partitions = trees.sparkSession.sparkContext.defaultParallelism
    joined = tree_lookup.attach(
        probes.repartition(n_partitions, "shard", "slice", col("probes")[0])
    )
    searches = select(trees, "nodes", "steps", first_probe="0").union(
        select(
            joined,
            nodes="concat(nodes, probes)",
            steps="concat(steps, array_repeat(0, size(probes)))",
            first_probe="size(nodes)",
        )
    )
    return searches.mapInArrow(
        partial(_search_bk_trees, radius=max_distance), "node long, target long"
    )


def build_shard_masks(n_fingerprints: int, max_distance: int) -> list[int]:
    """Build bit masks such that any two fingerprints within ``max_distance`` agree on at least one.

    The 64 bits are split into blocks, of which at most ``max_distance`` differ. Larger inputs use
    more blocks, and therefore more and wider masks, to keep the shards small.
    """
    for n_blocks in range(max_distance + 1, max_distance + 4):
        if n_fingerprints <= 32 << 64 * (n_blocks - max_distance) // n_blocks:
            break
    block_masks = [
        sum(1 << bit for bit in range(block, 64, n_blocks)) for block in range(n_blocks)
    ]
    masks = [
        sum(subset) for subset in combinations(block_masks, n_blocks - max_distance)
    ]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _iter_forests(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield chunks of rows with their tree sizes, flattened nodes, and each node's root index."""
    for batch in batches:
        for start in range(0, batch.num_rows, _TREES_AT_ONCE):
            rows = batch.slice(start, _TREES_AT_ONCE)
            sizes = rows["nodes"].value_lengths().to_numpy()
            nodes = rows["nodes"].flatten().to_numpy().view(np.uint64)
            yield rows, sizes, nodes, np.repeat(lengths_to_offsets(sizes)[:-1], sizes)


def _build_bk_trees(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Build a BK-tree per row, encoded in ``steps`` as each node's offset back to its parent."""
    for rows, sizes, nodes, roots in _iter_forests(batches):
        steps = (np.arange(len(nodes)) - bk_tree.grow(nodes, roots)).astype(np.int32)
        offsets = lengths_to_offsets(sizes).astype(np.int32)
        yield rows.append_column("steps", pa.ListArray.from_arrays(offsets, steps))


def _search_bk_trees(
    batches: Iterable[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    """Search each row's tree for its probes, emitting at most one edge per node."""
    for rows, sizes, nodes, roots in _iter_forests(batches):
        labels = indices = np.arange(len(nodes))
        parents = indices - rows["steps"].flatten().to_numpy()
        probes = np.flatnonzero(
            indices - roots >= np.repeat(rows["first_probe"].to_numpy(), sizes)
        )
        for pairs in bk_tree.within(nodes, parents, probes, roots[probes], radius):
            labels = update_component_labels(labels, *pairs)
        linked = np.flatnonzero(labels != indices)
        signed_nodes = nodes.view(np.int64)
        yield pa.record_batch(
            {"node": signed_nodes[linked], "target": signed_nodes[labels[linked]]}
        )
