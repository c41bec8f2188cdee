"""Mix sources to target weights using only SQL expressions.

1. Each source gets a target word count, which is converted to a quota of fixed-size blocks.
2. A binary tree over the output shards splits the quotas. Each node assigns an exact share of its
   blocks to its left child by multivariate hypergeometric sampling over its sources. This gives
   the shards the same distribution as a global shuffle of all blocks, without running one.
3. A source's documents are ordered randomly, once per epoch, and split into blocks. The blocks
   are permuted, then each shard takes its own range of them and shuffles its documents.

The tree treats each source as one bucket, called a *lot*. The number of lots per node is bounded,
so with high-cardinality sources such as web hosts, several share a lot and their blocks are
permuted together in step 3.

All randomness comes from hashing the seed and the rows, so results are deterministic regardless
of partitioning.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, expr

from scoremill.functions.sql import aggregate, assign, literal, select
from scoremill.llm.groups import (
    join_selected_documents,
    row_hash,
    hash_to_uniform,
    with_running_total,
)
from scoremill.llm.texts import column, text_or_empty
from scoremill.operators.lookup import LookupTable
from scoremill.operators.ranking import add_row_numbers
from scoremill.sources.scratch import checkpoint, stage_as_parquet

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SHARD_WORDS, FEWEST_SHARDS = 4_000_000, 16
# Multiplying by a prime larger than any quota permutes the integers modulo the quota.
_PRIME = 6_364_136_223_846_793_061
_LEVELS_PER_STAGE = 6

Weights = Mapping[str | None, float] | Sequence[float]


@dataclass(frozen=True)
class Mix:
    """A plan for sampling documents into shards.

    ``placements`` has one row per document occurrence, with its ``words``, ``shard`` and
    ``position``. Only a source's last placement can have fewer words than its document.
    """

    sizes: DataFrame
    sources: DataFrame
    placements: DataFrame
    shards: int

    def per_document(self) -> DataFrame:
        """Return each input row's size, source size, target, words sampled and first placement."""
        usage = aggregate(
            self.placements.groupBy("row_no"),
            taken="sum(words)",
            uses="count(*)",
            first="min(struct(shard, position))",
        )
        targets = LookupTable(
            self.sources.select("source", "source_size", "target"), ["source"]
        )
        return select(
            targets.attach(self.sizes, is_stored=True).join(usage, "row_no", "left"),
            "doc_id",
            "size",
            "source_size",
            "target",
            taken="coalesce(taken, 0)",
            uses="coalesce(uses, 0)",
            first_shard="first.shard",
            first_position="first.position",
        )

    def documents(
        self,
        documents: DataFrame,
        id_column: str = "doc_id",
        text_column: str = "text",
        max_partitions: int = 100_000,
    ) -> DataFrame:
        """Return one document row per placement, with one sorted partition per shard.

        A large corpus has millions of shards, too many for one shuffle task each. Above
        ``max_partitions``, consecutive shards share a partition; rows and order are unchanged.
        Texts are never truncated: a source's last placement is included only if it covers at least
        half of its document.
        """
        placements = self.placements.filter("2 * words >= size")
        placements = placements.select("doc_id", "row_hash", "shard", "position")
        rows = join_selected_documents(documents, placements, id_column, text_column)
        num_partitions = min(self.shards, max_partitions)
        partition_id = expr(f"int(shard * {num_partitions}L DIV {self.shards})")
        by_shard = rows.repartitionById(num_partitions, partition_id)
        return by_shard.sortWithinPartitions("shard", "position").select("document.*")


def mix_sources(
    documents: DataFrame,
    weights: Weights,
    volume: float = 1.0,
    max_epochs: float = 1.0,
    shards: int | None = None,
    block_words: int = 2048,
    seed: int = 42,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
    lots: int = 1024,
) -> Mix:
    """Plan a mix of ``volume`` times the corpus word count, allocated to sources by weight.

    ``weights`` is either a mapping from source to weight (default 0), or a sequence cycled over the
    sources in code point order, nulls last. Each source is capped at ``max_epochs`` epochs, and any
    shortfall is redistributed to the others by weight. Each source contributes its target, rounded
    to a whole word. ``lots`` limits the size of the tree's nodes; it can affect which shards a
    document is assigned to, but not how much is sampled.

    Null is treated as a regular source. Null, empty and blank texts have size 0 and are not placed.
    A document longer than a block belongs to the block in which it starts. Duplicate rows and rows
    with null ids each count as a document. Empty input gives an empty mix. Other columns are
    ignored, regardless of their names.
    """
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if (
        min(weight_values, default=-1) < 0
        or min(volume, max_epochs, block_words, lots, shards or 1) <= 0
    ):
        raise ValueError(
            "Give at least one weight, none negative, and only positive sizes."
        )
    inputs = documents.select(
        column(id_column).cast("long"),
        row_hash(id_column, text_column),
        column(source_column).cast("string"),
        text_or_empty(text_column),
    ).toDF("doc_id", "row_hash", "name", "text")
    sizes = select(
        inputs,
        "doc_id",
        "row_hash",
        row_no="monotonically_increasing_id()",
        source="struct(name)",
        size=f"bigint(regexp_count(text, {literal(WORD_PATTERN)}))",
    )
    sizes = stage_as_parquet(sizes, "document-sizes")
    sources = _with_targets(_assign_source_weights(sizes, weights), volume, max_epochs)
    sources = stage_as_parquet(
        _with_quotas(sources, block_words, lots), "source-quotas"
    )
    if not shards:
        total_words = aggregate(sources, words="coalesce(sum(quota), 0)").first().words
        shards = max(math.ceil(total_words / SHARD_WORDS), FEWEST_SHARDS)

    epochs = f"sequence(1, {math.ceil(max_epochs)})"
    candidates = assign(sizes.filter("size > 0"), epoch=f"explode({epochs})")
    candidates = assign(
        candidates, draw=f"epoch + {hash_to_uniform(str(seed), 'epoch', 'row_hash')}"
    )
    quotas = sources.select("source", "quota", "lot", "first_block", "lot_blocks")
    candidates = with_running_total(
        candidates, "source", "size", ["row_hash", "row_no"], quotas
    )
    block_idx = f"CAST(first_block + before DIV {block_words} AS DECIMAL(18))"
    sampled = assign(
        candidates.filter("before < quota"),
        words="least(size, quota - before)",
        slot=f"bigint(pmod({block_idx} * {_PRIME}BD + xxhash64({seed}, lot), nullif(lot_blocks, 0)))",
    )
    slots = select(
        allocate_shard_quotas(
            aggregate(sources.groupBy("lot"), blocks="sum(blocks)"), shards, seed
        ),
        "lot",
        "shard",
        slot="explode(sequence(first, first + blocks - 1))",
    )
    placements = select(
        sampled.join(slots.hint("merge"), ["lot", "slot"]),
        *("row_no", "doc_id", "row_hash", "size", "words", "shard"),
        source="source.name",
        position="row_number() OVER (PARTITION BY shard ORDER BY xxhash64(draw), before) - 1L",
    )
    return Mix(sizes, sources, placements, shards)


def allocate_shard_quotas(lots: DataFrame, shards: int, seed: int) -> DataFrame:
    """Allocate each ``lot``'s ``blocks`` to shards as disjoint ranges starting at ``first``.

    Every block is allocated, and shard totals differ by at most one.
    """
    nodes = aggregate(
        lots.filter("blocks > 0"),
        quotas="array_sort(collect_list(struct(lot, 0L AS first, blocks)))",
    ).selectExpr("0 AS shard", f"{shards} AS shards", "quotas")
    for level in range((shards - 1).bit_length()):
        if level and level % _LEVELS_PER_STAGE == 0:
            parallelism = nodes.sparkSession.sparkContext.defaultParallelism
            nodes = checkpoint(nodes.repartition(parallelism, "shard"))
        nodes = _split_nodes(nodes, seed)
    return nodes.selectExpr("shard", "inline(quotas)")


def _split_nodes(nodes: DataFrame, seed: int) -> DataFrame:
    """Split each node in two, sampling the left child's blocks from each lot in turn."""
    hash_key = f"{seed}, shard, shards, quota.lot"
    sampled_blocks = _sample_hypergeometric(
        "urn.blocks", "quota.blocks", "urn.draws", hash_key
    )
    nodes = assign(
        nodes,
        half="int(shards DIV 2)",
        total="aggregate(quotas, 0L, (n, q) -> n + q.blocks)",
    )
    nodes = assign(
        nodes,
        lefts=f"""aggregate(
            quotas,
            struct(total AS blocks, total * half DIV shards AS draws, array_repeat(0L, 0) AS lefts),
            (urn, quota) -> transform(array({sampled_blocks}), n -> named_struct(
                'blocks', urn.blocks - quota.blocks,
                'draws', urn.draws - n,
                'lefts', array_append(urn.lefts, n)))[0],
            urn -> urn.lefts)""",
    )

    def build_child(shard: str, shards: str, first: str, blocks: str) -> str:
        quota = f"named_struct('lot', q.lot, 'first', {first}, 'blocks', {blocks})"
        quotas = (
            f"filter(zip_with(quotas, lefts, (q, n) -> {quota}), q -> q.blocks > 0)"
        )
        return f"named_struct('shard', {shard}, 'shards', {shards}, 'quotas', {quotas})"

    left = build_child("shard", "half", "q.first", "n")
    right = build_child("shard + half", "shards - half", "q.first + n", "q.blocks - n")
    return nodes.selectExpr(f"inline(array({left}, {right}))").filter("shards > 0")


def _sample_hypergeometric(
    total: str, successes: str, draws: str, hash_key: str
) -> str:
    """Build SQL that samples the number of successes in ``draws`` draws without replacement.

    Uses weighted reservoir sampling over the outcomes within twelve standard deviations of the
    mean. Each outcome replaces the current sample according to its ``share`` of the cumulative
    probability, so only the ratios of consecutive probabilities are needed.
    """
    mean = f"(double({successes}) * {draws} / {total})"
    margin = f"(12 * sqrt({mean}) + 12)"
    lower_bound = (
        f"greatest(0, {draws} + {successes} - {total}, floor({mean} - {margin}))"
    )
    upper_bound = f"least({successes}, {draws}, ceil({mean} + {margin}))"
    remaining_failures = f"({total} - {successes} - {draws} + k + 1)"
    ratio = (
        f"(double({successes} - k) * ({draws} - k) / (k + 1) / {remaining_failures})"
    )
    return f"""aggregate(
        sequence({lower_bound}, {upper_bound}),
        struct(0L AS pick, 1D AS share),
        (seen, k) -> named_struct(
            'pick', IF({hash_to_uniform(hash_key, "k")} < seen.share, k, seen.pick),
            'share', 1 - 1 / (1 + seen.share * {ratio})),
        seen -> seen.pick)"""


def _assign_source_weights(sizes: DataFrame, weights: Weights) -> DataFrame:
    """Return each source's ``number`` (1-based, in name order), ``source_size`` and ``weight``."""
    if isinstance(weights, Mapping):
        cases = [
            f"WHEN source.name <=> {literal(s)} THEN {float(w)}D"
            for s, w in weights.items()
        ]
        weight = f"CASE {' '.join(cases)} ELSE 0D END"
    else:
        weight = f"{literal(list(map(float, weights)))}[(number - 1) % {len(weights)}]"
    sources = aggregate(sizes.groupBy("source"), source_size="sum(size)")
    numbered = add_row_numbers(sources, [], [asc_nulls_last("source.name")], "number")
    return stage_as_parquet(assign(numbered, weight=weight), "source-weights")


def _with_targets(sources: DataFrame, volume: float, max_epochs: float) -> DataFrame:
    """Add ``target``: each source's weight times a global scale factor, limited to its cap.

    Each iteration increases the scale to redistribute the shortfall from capped sources. It
    collects at most two rows per distinct weight, regardless of the number of sources.
    """
    cap = f"source_size * {literal(float(max_epochs))}"
    scale = 0.0
    while True:
        allocation = f"weight * {literal(scale)}"
        groups = assign(sources, is_capped=f"{allocation} > {cap}").groupBy(
            "weight", "is_capped"
        )
        groups = aggregate(
            groups, sources="count(*)", size="sum(source_size)"
        ).collect()
        target_words = volume * sum(row.size for row in groups)
        capped_words = max_epochs * sum(row.size for row in groups if row.is_capped)
        uncapped_weight = math.fsum(
            row.weight * row.sources for row in groups if not row.is_capped
        )
        if (
            not uncapped_weight
            or (new_scale := (target_words - capped_words) / uncapped_weight) <= scale
        ):
            return assign(sources, target=f"least({cap}, {allocation})")
        scale = new_scale


def _with_quotas(sources: DataFrame, block_words: int, lots: int) -> DataFrame:
    """Add each source's word ``quota``, number of ``blocks``, and block offset within its lot."""
    sources = assign(
        sources, quota="bigint(round(target))", lot=f"int((number - 1) % {lots})"
    )
    sources = assign(sources, blocks=f"ceil(quota / {block_words})")
    return assign(
        sources,
        first_block="sum(blocks) OVER (PARTITION BY lot ORDER BY number) - blocks",
        lot_blocks="sum(blocks) OVER (PARTITION BY lot)",
    )
