"""Mix sources to target weights using a low-discrepancy schedule.

Each source's documents are shuffled, upsampled if its target exceeds its size, and packed into
blocks with a fixed word count. Each source is also assigned a subinterval of the unit interval in
proportion to its target. Slot *i* of the mix goes to the source whose interval contains the *i*-th
van der Corput point, and a source's *n*-th slot holds its *n*-th block. As a result, every
contiguous range of slots approximates the weights, as does the whole mix.

This module uses only built-in Spark functions. No source is sorted in a single task, and the list
of sources is never collected to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    floor,
    getbit,
    inline_outer,
    least,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    shiftleft,
    shiftright,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from playmart.llm.columns import WHITE_SPACE, let
from playmart.llm.documents import document_key, select_documents, join_document_rows
from playmart.operators.joins import null_safe_join, hint_shuffle_join
from playmart.operators.ordering import with_global_row_index, with_running_total
from playmart.storage.scratch import materialize, materialize_with_metrics

# Bin size that turns the range join between points and source intervals into an equi-join.
_POINTS_PER_CELL = 64


@dataclass(frozen=True)
class MixConfig:
    """Word budget, sampling and block size settings for a mix."""

    budget: float = 1.0
    """Word count of the mix, as a multiple of the corpus word count."""
    max_passes: int = 3
    """Maximum number of times a document can be sampled."""
    block_words: int = 2048
    seed: int = 0


@dataclass(frozen=True)
class MixPlan:
    """A planned mix. ``origin`` wraps the source in a struct so that null is a valid source."""

    sizes: DataFrame
    """Each ``document`` with its ``origin`` and ``size``."""
    targets: DataFrame
    """Each ``origin`` with its ``source_size`` and ``target``."""
    pieces: DataFrame
    """Document spans, positioned by ``slot`` and ``offset``. Each covers ``words`` words of a
    ``document`` starting at ``first_word``, in pass ``epoch``. Slot numbers are not contiguous."""

    def taken(self) -> DataFrame:
        """Return ``doc_id``, ``size``, ``source_size``, ``target`` and words ``taken`` per document."""
        word_counts = self.pieces.groupBy("document").agg(F.sum("words").alias("taken"))
        joined = null_safe_join(
            self.sizes.join(word_counts, "document", "left"), self.targets, ["origin"]
        )
        return joined.selectExpr(
            "document.doc_id",
            "size",
            "source_size",
            "target",
            "coalesce(taken, 0) AS taken",
            "origin.source",
            "document",
        )


def document_sizes(docs: DataFrame) -> DataFrame:
    """Return each ``document`` with its ``origin`` and ``size`` in words (0 for null text).

    Rows are deduplicated on ``doc_id``, ``text`` and ``source``. Other columns are ignored.
    """
    word_count = regexp_count("text", lit(f"[^{WHITE_SPACE}]+"))
    sizes = docs.select(
        document_key("text", "source").alias("document"),
        struct("source").alias("origin"),
        coalesce(word_count, lit(0)).cast("bigint").alias("size"),
    )
    return materialize(sizes.distinct(), "document-sizes")


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin, in code point order with nulls last."""
    sources = docs.select("source").distinct()
    ranked = with_global_row_index(sources, [asc_nulls_last("source")], "index")
    weights = lit([float(weight) for weight in cycle])
    return ranked.select("source", weights[col("index") % len(cycle)].alias("weight"))


def plan_mix(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> MixPlan:
    """Plan the mix of ``docs``, given a table of ``source`` and ``weight``.

    The budget is allocated by weight. Each target is capped at ``max_passes`` times the source's
    size, and the excess is redistributed to the other sources. Each source meets its target to the
    nearest word, so its last block may be short and its last document truncated. Sources without a
    positive weight and documents without words are excluded, and empty input gives an empty mix.
    The plan is deterministic for given documents and seed, regardless of row order or partitioning.
    """
    sizes = document_sizes(docs)
    targets, num_blocks = _assign_source_intervals(
        _allocate_word_budget(sizes, weights, config), config
    )
    slots = _build_schedule(targets, num_blocks)
    spans = _pack_blocks(sizes, targets, config).join(
        hint_shuffle_join(slots), ["origin", "block"]
    )
    columns = ["slot", "offset", "origin", "document", "epoch", "first_word", "words"]
    return MixPlan(
        sizes, targets.select("origin", "source_size", "target"), spans.select(*columns)
    )


def mix_documents(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Return the mix as whole rows of ``docs``, one copy per sample, with the original ``doc_id``.

    A document truncated by its source's target is included if at least half of it is sampled.
    """
    sampled = plan_mix(docs, weights, config).taken().filter("taken > 0")
    copies = expr("array_repeat(document, int((2 * taken + size) div (2 * size)))")
    selected_keys = sampled.select(explode(copies).alias("document"))
    return select_documents(docs, document_key("text", "source"), selected_keys)


def build_mix_blocks(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Return the mix as text, one row per block of ``plan_mix``. Train in ``slot`` order.

    Each block has a ``source``, a ``words`` count, and ``parts`` with the ``doc_id`` and ``text``
    of each document span. Whitespace within a span is preserved. Documents are split before being
    grouped into blocks, so a long document is shuffled once instead of once per block.
    """
    span_struct = struct("slot", "offset", "first_word", "words")
    spans = plan_mix(docs, weights, config).pieces
    doc_spans = hint_shuffle_join(
        spans.groupBy("document").agg(collect_list(span_struct).alias("cuts"))
    )
    joined = join_document_rows(
        docs.select("doc_id", "text", "source"),
        document_key("text", "source"),
        doc_spans,
    )

    def extract_spans(words: Column) -> Column:
        def with_text(span: Column) -> Column:
            text = array_join(F.slice(words, span["first_word"] + 1, span["words"]), "")
            return span.withField(
                "text", regexp_replace(text, f"^[{WHITE_SPACE}]+", "")
            )

        return transform("cuts", with_text)

    word_pattern = lit(rf"\G[{WHITE_SPACE}]*+[^{WHITE_SPACE}]+")
    text_spans = let(regexp_extract_all("row.text", word_pattern, 0), extract_spans)
    parts = sort_array(collect_list(struct("offset", "doc_id", "text")))
    return (
        joined.select("row.doc_id", "row.source", inline_outer(text_spans))
        .groupBy("slot", "source")
        .agg(F.sum("words").alias("words"), parts.alias("parts"))
        .withColumn("parts", transform("parts", lambda part: part.dropFields("offset")))
    )


def van_der_corput(index: Column, bits: int) -> Column:
    """Bit-reverse an index below ``2 ** bits`` to get its point, in units of ``2 ** -bits``."""
    digits = (getbit(index, lit(bit)).cast("bigint") for bit in range(bits))
    return sum(
        (shiftleft(digit, bits - 1 - bit) for bit, digit in enumerate(digits)), lit(0)
    )


def _allocate_word_budget(
    sizes: DataFrame, weights: DataFrame, config: MixConfig
) -> DataFrame:
    """Allocate by water-filling: raise words per unit weight until uncapped sources fill the budget."""
    totals = sizes.groupBy("origin").agg(
        F.sum("size").alias("source_size"), count("*").alias("documents")
    )
    source_weights = weights.groupBy(struct("source").alias("origin")).agg(
        expr("sum(weight) AS weight")
    )
    weighted = totals.join(source_weights, "origin", "left").withColumns(
        {
            "weight": expr("greatest(weight, 0D)"),
            "cap": col("source_size") * config.max_passes,
        }
    )
    metric_exprs = {"words": F.sum("source_size"), "weight": F.sum("weight")}
    sources, metrics = materialize_with_metrics(weighted, "sources", **metric_exprs)
    budget = config.budget * (metrics["words"] or 0)
    level = 0.0
    capped_words = 0
    uncapped_weight = metrics["weight"]
    while (
        uncapped_weight
        and (next_level := (budget - capped_words) / uncapped_weight) > level
    ):
        level = next_level
        is_capped = col("cap") < level * col("weight")
        capped_words, uncapped_weight = sources.agg(
            F.sum(when(is_capped, col("cap")).otherwise(0)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
    return sources.withColumn("target", least(col("cap"), level * col("weight")))


def _assign_source_intervals(
    targets: DataFrame, config: MixConfig
) -> tuple[DataFrame, int]:
    """Return each source's ``[low, high)`` interval, one point per block, and the total blocks."""
    block_counts = targets.withColumn(
        "quota", F.round("target").cast("bigint")
    ).withColumns(
        {
            "blocks": expr(
                f"(quota + {config.block_words - 1}) div {config.block_words}"
            ),
            "place": xxhash64("origin", lit(config.seed)),
        }
    )
    cumulative = with_running_total(
        block_counts, [], ["place", "origin"], shiftright("place", 56), col("blocks")
    )
    intervals = cumulative.selectExpr(
        "*", "running_total - blocks AS low", "running_total AS high"
    )
    intervals, metrics = materialize_with_metrics(
        intervals, "targets", blocks=F.sum("blocks")
    )
    return intervals, metrics["blocks"] or 0


def _build_schedule(targets: DataFrame, num_blocks: int) -> DataFrame:
    """Assign each ``slot`` an ``origin`` and a ``block``, which is its rank within that origin.

    The first ``2 ** bits`` points cover each multiple of ``2 ** -bits`` exactly once, so a source
    gets exactly one slot per block. Slots whose points fall outside every interval are unused.
    """
    bits = max(num_blocks - 1, 1).bit_length()
    points = (
        targets.sparkSession.range(1 << bits)
        .select(col("id").alias("slot"), van_der_corput(col("id"), bits).alias("point"))
        .withColumn("cell", expr(f"point div {_POINTS_PER_CELL}"))
    )
    cells = targets.filter("blocks > 0").selectExpr(
        "origin",
        "low",
        "high",
        f"explode(sequence(low div {_POINTS_PER_CELL}, (high - 1) div {_POINTS_PER_CELL})) AS cell",
    )
    slots = points.join(hint_shuffle_join(cells), "cell").filter(
        "low <= point AND point < high"
    )
    bucket = floor(col("slot") / (1 << bits) * expr("sqrt(high - low)"))
    ranked = with_running_total(slots, ["origin"], ["slot"], bucket, lit(1))
    return ranked.selectExpr("origin", "running_total - 1 AS block", "slot")


def _pack_blocks(sizes: DataFrame, targets: DataFrame, config: MixConfig) -> DataFrame:
    """Return the document spans in each ``block`` of each source, reshuffling every epoch."""
    quotas = targets.filter("quota > 0").select(
        "origin", "source_size", "documents", "quota"
    )
    doc_epochs = (
        null_safe_join(sizes.filter("size > 0"), quotas, ["origin"])
        .withColumn(
            "epoch", expr("explode(sequence(0, int((quota - 1) div source_size)))")
        )
        .withColumn("draw", xxhash64("document", "epoch", lit(config.seed)) / 2.0**65)
    )
    # Use about sqrt(documents) buckets per epoch to keep both levels of the running total small.
    bucket = floor(expr("2 * (epoch + draw) * sqrt(documents)"))
    order_by = ["epoch", "draw", "document"]
    block_size = config.block_words
    return (
        with_running_total(doc_epochs, ["origin"], order_by, bucket, col("size"))
        .selectExpr(
            "*", "running_total - size AS start", "least(running_total, quota) AS stop"
        )
        .filter("start < stop")
        .selectExpr(
            "*",
            f"explode(sequence(start div {block_size}, (stop - 1) div {block_size})) AS block",
        )
        .withColumn("at", expr(f"greatest(start, block * {block_size})"))
        .selectExpr(
            "origin",
            "block",
            f"at - block * {block_size} AS offset",
            "document",
            "epoch",
            "at - start AS first_word",
            f"least(stop, (block + 1) * {block_size}) - at AS words",
        )
    )
