"""Mix sources to target weights with a low-discrepancy schedule, using only built-in DataFrame operations.

Each source's documents are shuffled once per epoch and concatenated into a stream, which is split into blocks with a
fixed number of words. Slot ``j`` of the mix is assigned to the source whose cumulative weight interval contains the
``j``-th van der Corput point, and a source's ``r``-th slot receives its ``r``-th block. As a result, every contiguous
range of the mix approximates the target proportions, not just the mix as a whole.

Only the sources table is ever processed in a single task. Running sums over a source's documents or slots are
partitioned.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from textgate.functions.arrays import bind_once
from textgate.llm.frames import WORD_PATTERN, document_key, stage, unique_column_name
from textgate.operators.hot_groups import with_running_sum

# A source's documents in one epoch, and its slots, are each ranked in up to 2 ** _PARTITION_BITS partitions.
_PARTITION_BITS = 12

_PIECE_COLUMNS = ("slot", "position", "epoch", "first_word", "n_words")


class MixPlan(NamedTuple):
    """The sampling plan for a mix. It contains no text.

    ``documents`` has ``(row, document, source, size)`` for each input row. ``sources`` includes ``(source, source_size,
    target)``. Each row of ``pieces`` places ``n_words`` words of a ``row`` and ``document``, starting at
    ``first_word``, at word offset ``position`` of the block in ``slot``; ``epoch`` is the pass over the source. All
    indices are zero-based. Slot numbers define the order of the mix and are not contiguous.
    """

    documents: DataFrame
    sources: DataFrame
    pieces: DataFrame


def cyclic_weights(cycle: Sequence[float]) -> Callable[[Column], Column]:
    """Return a weight function that repeats ``cycle`` over the sources in code point order, nulls last."""

    def get_weight(source: Column) -> Column:
        index = F.row_number().over(Window.orderBy(source.asc_nulls_last())) - 1
        return F.get(F.array(*map(F.lit, cycle)), index % len(cycle))

    return get_weight


def plan_mix(
    docs: DataFrame,
    weight_fn: Callable[[Column], Column],
    *,
    budget: float = 1.0,
    max_epochs: float = 2.0,
    block_words: int = 2048,
    seed: int = 0,
) -> MixPlan:
    """Allocate ``budget`` times the word count of ``docs`` across sources, weighting each name by ``weight_fn``.

    Each target is capped at ``max_epochs`` times the size of its source. The excess is redistributed to the other
    sources by weight, and discarded once all are capped. Sources without a positive weight are not sampled. Targets
    are rounded to the nearest word, so a source's last block may be short and its last document truncated. The plan
    depends only on the input rows and ``seed``.

    Null is treated as its own source. A null or empty text has size 0 and is never sampled. Every row counts, including
    duplicates and rows with a null id. Long texts span multiple blocks. Other columns are not read. Empty input
    returns an empty plan.
    """
    word_count = F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "bigint"
    )
    row_id = F.monotonically_increasing_id()
    sizes = docs.select(
        row_id.alias("row"),
        document_key("source").alias("document"),
        "source",
        word_count.alias("size"),
    )
    documents = stage(sizes, "document-sizes")
    sources = stage(
        _with_block_ranges(
            _compute_targets(documents, weight_fn, budget, max_epochs), block_words
        ),
        "source-targets",
    )
    blocks = _split_into_blocks(documents, sources, block_words, seed)
    pieces = blocks.join(_assign_slots(sources), ["source_id", "block"])
    return MixPlan(
        documents, sources, pieces.select("row", "document", *_PIECE_COLUMNS)
    )


def count_sampled_words(plan: MixPlan) -> DataFrame:
    """Return ``(doc_id, size, source_size, target, taken, source)`` per input row. ``taken`` sums words over epochs."""
    sampled_counts = plan.pieces.groupBy("row").agg(F.sum("n_words").alias("taken"))
    rows = _join_sources(
        plan.documents.join(sampled_counts, "row", "left"),
        plan.sources,
        "source_size",
        "target",
    )
    sampled_words = F.coalesce("taken", F.lit(0)).alias("taken")
    return rows.select(
        "document.doc_id", "size", "source_size", "target", sampled_words, "source"
    )


def build_mixed_texts(docs: DataFrame, plan: MixPlan) -> DataFrame:
    """Return one row per piece of ``plan``, with its document's columns and ``text`` sliced to the piece's words.

    Whitespace is preserved. ``slot``, ``position``, ``epoch``, ``first_word`` and ``n_words`` are added, overwriting
    any existing columns with those names. Sort by slot and position to read the mix in order.
    """
    key_col = unique_column_name(docs, "document")
    pieces_col = unique_column_name(docs, "pieces")
    # Collect pieces per row rather than per document, since any number of duplicate rows may share a document key.
    by_row = plan.pieces.groupBy("row", F.col("document").alias(key_col))
    row_pieces = by_row.agg(
        F.collect_list(F.struct(*_PIECE_COLUMNS)).alias(pieces_col)
    ).drop("row")
    sampled = (
        docs.withColumn(key_col, document_key("source"))
        .dropDuplicates([key_col])
        .join(row_pieces, key_col)
    )

    def slice_pieces(words: Column) -> Column:
        def with_text(piece: Column) -> Column:
            return piece.withField(
                "text",
                F.array_join(F.slice(words, piece.first_word + 1, piece.n_words), ""),
            )

        return F.transform(pieces_col, with_text)

    words_with_whitespace = F.regexp_extract_all(
        "text", F.lit(rf"\s*+{WORD_PATTERN}\s*+"), 0
    )
    exploded = sampled.withColumn(
        pieces_col, F.explode(bind_once(words_with_whitespace, slice_pieces))
    )
    return exploded.withColumns(
        {name: F.col(pieces_col)[name] for name in ("text", *_PIECE_COLUMNS)}
    ).drop(key_col, pieces_col)


def _compute_targets(
    documents: DataFrame,
    weight_fn: Callable[[Column], Column],
    budget: float,
    max_epochs: float,
) -> DataFrame:
    """Compute ``(source, source_size, target)`` by water-filling: ``target = min(cap, weight * shared level)``."""
    sizes = documents.groupBy("source").agg(F.sum("size").alias("source_size"))
    weighted = sizes.withColumn(
        "weight", F.greatest(weight_fn(F.col("source")).cast("double"), F.lit(0.0))
    )
    cap = F.col("source_size") * float(max_epochs)
    weight = F.col("weight")
    all_sources = Window.partitionBy()
    fill_order = Window.orderBy(F.try_divide(cap, weight).asc_nulls_last(), "source")
    # Each row's level assumes earlier sources are capped and the rest share the remainder. The true level is the maximum.
    remaining_budget = F.sum("source_size").over(all_sources) * float(budget) - (
        F.sum(cap).over(fill_order) - cap
    )
    remaining_weight = (
        F.sum(weight).over(all_sources) - F.sum(weight).over(fill_order) + weight
    )
    levels = weighted.withColumn(
        "level", F.when(weight > 0, F.try_divide(remaining_budget, remaining_weight))
    )
    target = F.least(
        cap, weight * F.coalesce(F.max("level").over(all_sources), F.lit(0.0))
    )
    return levels.select("source", "source_size", target.alias("target"))


def _with_block_ranges(sources: DataFrame, block_words: int) -> DataFrame:
    """Add ``source_id``, the word ``quota``, and the source's range ``[low, high)`` of cumulative block counts."""
    source_order = Window.orderBy(F.col("source").asc_nulls_last())
    n_blocks = F.expr(f"(quota + {block_words - 1}) div {block_words}")
    high = F.sum(n_blocks).over(source_order)
    with_quota = sources.withColumn("quota", F.round("target").cast("bigint"))
    return with_quota.withColumns(
        {
            "source_id": F.row_number().over(source_order),
            "low": high - n_blocks,
            "high": high,
        }
    )


def _join_sources(rows: DataFrame, sources: DataFrame, *columns: str) -> DataFrame:
    lookup = sources.select(F.col("source").alias("name"), *columns)
    return rows.join(lookup, F.col("source").eqNullSafe(F.col("name"))).drop("name")


def _assign_slots(sources: DataFrame) -> DataFrame:
    """Return ``(source_id, block, slot)``, assigning each block of each source to a slot.

    Scaled by ``2 ** bits``, the first ``2 ** bits`` van der Corput points are the bit-reversal permutation of the
    integers below that number. Each occurs once, so a source gets exactly as many slots as it has blocks.
    """
    total_blocks = sources.agg(F.max("high")).first()[0] or 0
    bits = max(total_blocks - 1, 1).bit_length()
    bucket_shift = max(bits - _PARTITION_BITS, 0)
    point = F.conv(F.reverse(F.lpad(F.bin("id"), bits, "0")), 2, 10).cast("bigint")
    points = sources.sparkSession.range(1 << bits).select(
        F.col("id").alias("slot"), point.alias("point")
    )

    buckets = F.explode(
        F.sequence(
            F.shiftright("low", bucket_shift),
            F.shiftright(F.col("high") - 1, bucket_shift),
        )
    )
    ranges = sources.filter("high > low").select(
        "source_id", "low", "high", buckets.alias("cell")
    )
    joined = points.withColumn("cell", F.shiftright("point", bucket_shift)).join(
        ranges, "cell"
    )
    slots = joined.filter("point >= low AND point < high").select(
        "source_id", "slot", F.lit(1).alias("one")
    )
    ranked = with_running_sum(
        slots,
        "source_id",
        "slot",
        "one",
        slot=F.shiftright("slot", bucket_shift),
        name="rank",
    )
    return ranked.select("source_id", (F.col("rank") - 1).alias("block"), "slot")


def _split_into_blocks(
    documents: DataFrame, sources: DataFrame, block_words: int, seed: int
) -> DataFrame:
    """Split each source's shuffled documents into pieces at block boundaries, up to the source's quota."""
    rows = _join_sources(
        documents.filter("size > 0"),
        sources.filter("quota > 0"),
        "source_id",
        "source_size",
        "quota",
    )
    epochs = rows.withColumn(
        "epoch",
        F.explode(F.sequence(F.lit(0), F.expr("int((quota - 1) div source_size)"))),
    )
    shuffle_key = F.xxhash64("document", "epoch", F.lit(seed))
    shuffled = epochs.withColumn(
        "turn", F.struct(shuffle_key.alias("draw"), "document", "row")
    )
    partition = F.col("epoch").cast("bigint") * (1 << _PARTITION_BITS) + F.shiftright(
        F.col("turn.draw"), 64 - _PARTITION_BITS
    )
    with_offsets = with_running_sum(
        shuffled, "source_id", "turn", "size", slot=partition, name="reach"
    )

    spans = with_offsets.withColumns(
        {"start": F.col("reach") - F.col("size"), "end": F.least("reach", "quota")}
    )
    blocks = F.explode(
        F.expr(f"sequence(start div {block_words}, (end - 1) div {block_words})")
    )
    piece_start = F.greatest("start", F.col("block") * block_words)
    return (
        spans.filter("start < end")
        .withColumn("block", blocks)
        .withColumns(
            {
                "position": (piece_start - F.col("block") * block_words).cast("int"),
                "first_word": (piece_start - F.col("start")).cast("int"),
                "n_words": (
                    F.least("end", (F.col("block") + 1) * block_words) - piece_start
                ).cast("int"),
            }
        )
    )
