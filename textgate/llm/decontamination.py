"""Fuzzy matching of benchmark text in documents, using q-gram filtering and banded alignment.

A passage is any ``m``-character substring of a benchmark item. If a passage occurs with at most ``k`` edits, at least
``m + 1 - q * (k + 1)`` of its q-grams occur unchanged (the q-gram lemma; Jokinen and Ukkonen, 1991), on at most
``k + 1`` adjacent diagonals. Shared q-grams are therefore counted in a sliding window along bands of diagonals that
overlap by ``k`` (Rasmussen, Stoye and Myers, 2006), and each passage whose window reaches the threshold is aligned
within its band. The filter has no false negatives.
"""

import sys
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textgate.llm.blocks import (
    GOLDEN_RATIO_64,
    make_block_udf,
    counts_to_offsets,
    eight_byte_windows,
    group_structs_by_text,
    concat_ranges,
    run_start_mask,
)
from textgate.storage.mapped import store_shards

# Bytes of benchmark text per index shard. Building a shard takes about 60 times as much memory.
SHARD_BYTES = 2 << 20

MATCHES = "array<struct<item_id: bigint, passages: bigint, item_passages: bigint, edits: bigint>>"
_FOUND = pa.schema(
    dict.fromkeys(
        ["owner", "item_id", "passages", "item_passages", "edits"], pa.int64()
    )
)

# Bands start every 2 ** _BAND_BITS diagonals. The stride increases for larger edit budgets.
_BAND_BITS = 4

# Approximate limits on the number of q-gram hits and alignments that a task holds in memory.
_HITS_AT_ONCE = 1 << 19
_ALIGNMENTS_AT_ONCE = 1 << 12

# Number of alignment rows to compute before pruning passages that exceed their edit budget.
_ROWS_AT_ONCE = 16

# Padding between texts. Never equal to a passage character.
_GAP = 0
_SPACE = ord(" ")


@dataclass(frozen=True)
class MatchTolerance:
    """Match criteria: any ``passage_chars`` consecutive characters of an item, with up to ``edit_percent`` edited.

    A shorter item is a single passage. Items shorter than ``exact_below`` characters must match exactly and on word
    boundaries, since they would otherwise match by chance or inside other words. ``q`` only affects performance.
    """

    passage_chars: int = 64
    edit_percent: int = 10
    exact_below: int = 32
    q: int = 8

    def __post_init__(self):
        if (
            not 1 <= self.q <= 8
            or self.edit_percent < 0
            or not self.exact_below <= self.passage_chars <= 10_000
        ):
            raise ValueError(
                "need 1 <= q <= 8, edit_percent >= 0 and exact_below <= passage_chars <= 10000"
            )
        if (
            self.shared_grams(np.arange(self.exact_below, self.passage_chars + 1)).min()
            < 1
        ):
            raise ValueError(
                "so many edits could destroy every q-gram of a passage: lower q or raise exact_below"
            )

    def edits(self, length):
        """Return the edit budget (maximum edit distance) for a passage of the given length."""
        return length * self.edit_percent // 100

    def shared_grams(self, length):
        """Return the minimum number of q-grams that a passage of the given length shares with any match."""
        return length + 1 - self.q * (self.edits(length) + 1)


def with_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    tolerance: MatchTolerance = MatchTolerance(),
    *,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Add a ``matches`` column listing the ``benchmark`` items ``(item_id, text)`` found in each document.

    Matches are sorted by item ID. Each reports how many of the item's ``item_passages`` matched and the minimum
    ``edits`` among them.

    Both sides are lowercased, and runs of non-alphanumeric characters are collapsed to a single space. Executors index
    the benchmark in shards of about ``shard_bytes`` on shared storage. The corpus is scanned once without a shuffle,
    regardless of the number of shards.

    Texts are searched in full. Null or empty texts get an empty array. Results depend only on the text, so duplicate
    rows get identical results and IDs may be null. Benchmark items are deduplicated, and those with no alphanumeric
    characters are ignored. An existing ``matches`` column is overwritten. An empty benchmark matches nothing, and
    empty ``docs`` produce an empty result.
    """
    items = benchmark.select(
        F.col("item_id").cast("bigint"), F.make_valid_utf8("text").alias("text")
    )
    items = items.filter("text IS NOT NULL").distinct()
    num_shards = (
        items.agg(F.sum(F.octet_length("text") + 16)).first()[0] or 0
    ) // shard_bytes + 1
    folding_table = docs.sparkSession.sparkContext.broadcast(build_case_folding_table())

    def build_shard(rows: pa.Table) -> pa.Table:
        return build_index_shard(
            rows["item_id"],
            NormalizedTexts(rows["text"], tolerance, folding_table.value),
            tolerance,
        )

    shard_store = store_shards(
        items, F.xxhash64("item_id", "text"), num_shards, build_shard
    )

    def search_block(block: pa.Array) -> pa.Array:
        texts = NormalizedTexts(block, tolerance, folding_table.value)
        shards = filter(None, map(shard_store.open, range(num_shards)))
        return group_matches_by_text(
            [PassageIndex(shard, tolerance).search(texts) for shard in shards],
            len(block),
        )

    return docs.withColumn(
        "matches", F.sort_array(make_block_udf(search_block, MATCHES)("text"))
    )


class NormalizedTexts:
    """Case-folded ``characters`` and q-gram hashes of a text batch, padded so that no match can span two texts."""

    def __init__(
        self, texts: pa.Array, tolerance: MatchTolerance, folding_table: np.ndarray
    ):
        texts = texts.fill_null("")
        gap_width = tolerance.edits(tolerance.passage_chars) + 1
        joined = (" " * gap_width).join(["", *texts.to_pylist(), ""])
        characters = folding_table.take(
            np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        )
        gap_starts = counts_to_offsets(pc.utf8_length(texts).to_numpy() + gap_width)
        characters[gap_starts[:, None] + np.arange(gap_width)] = _GAP
        self.characters = characters = characters[
            (characters != _SPACE) | np.roll(characters > _SPACE, 1)
        ]
        gap_starts = np.flatnonzero(characters == _GAP)[::gap_width]
        self.starts = gap_starts[:-1] + gap_width
        self.ends = gap_starts[1:] - (characters[gap_starts[1:] - 1] == _SPACE)
        characters[self.ends] = _GAP

        # Hash collisions only add false positives, which the alignment step rejects.
        self._grams = eight_byte_windows(
            characters.astype(np.uint8).tobytes()
        ) << np.uint64(64 - 8 * tolerance.q)
        self._grams ^= self._grams >> np.uint64(32)
        self._grams *= GOLDEN_RATIO_64

    def slots(self, bits: int) -> np.ndarray:
        """Return the slot of the q-gram at each position, for a hash table of size ``2 ** bits``."""
        return (self._grams >> np.uint64(64 - bits)).view(np.int64)


def build_index_shard(
    item_ids: pa.ChunkedArray, items: NormalizedTexts, tolerance: MatchTolerance
) -> pa.Table:
    """Build a shard as one row of arrays: the concatenated items and a q-gram index of those that allow edits."""
    lengths = items.ends - items.starts
    gram_counts = np.where(
        lengths >= tolerance.exact_below, lengths - tolerance.q + 1, 0
    )
    positions = concat_ranges(items.starts, gram_counts)
    min_hits = np.zeros(len(items.characters), np.int16)
    min_hits[positions] = np.repeat(
        tolerance.shared_grams(np.minimum(lengths, tolerance.passage_chars)),
        gram_counts,
    )
    bits = max(len(positions).bit_length() + 2, 20)
    slots = items.slots(bits)[positions]
    slot_counts = np.bincount(slots, minlength=1 << bits)
    arrays = {
        "item_ids": item_ids.combine_chunks(),
        "characters": items.characters,
        "starts": items.starts,
        "ends": items.ends,
        "needed": min_hits,
        "places": positions[np.argsort(slots)].astype(np.int32),
        "slot_starts": counts_to_offsets(slot_counts).astype(np.int32),
        "occupied": (slot_counts > 0).view(np.uint8),
    }
    return pa.table(
        {
            name: pa.ListArray.from_arrays([0, len(array)], array)
            for name, array in arrays.items()
        }
    )


def group_matches_by_text(found: list[pa.Table], size: int) -> pa.Array:
    """Combine per-shard search results into one ``MATCHES`` array for each of ``size`` texts."""
    rows = pa.concat_tables([_FOUND.empty_table(), *found]).sort_by("owner")
    fields = {name: rows[name].combine_chunks() for name in _FOUND.names}
    return group_structs_by_text(fields.pop("owner").to_numpy(), size, fields)


class PassageIndex:
    """Searches a ``build_index_shard`` shard in place. Passages are identified by their start offset in the shard."""

    def __init__(self, shard: pa.RecordBatch | pa.Table, tolerance: MatchTolerance):
        self._tolerance = tolerance
        self._budget = tolerance.edits(tolerance.passage_chars)
        self._band_bits = max(_BAND_BITS, self._budget.bit_length())
        self._item_ids, *arrays = (column[0].values for column in shard.columns)
        self._characters, self._starts, self._ends, self._needed, *hash_table = (
            array.to_numpy() for array in arrays
        )
        self._places, self._slot_starts, self._occupied = hash_table

    def search(self, texts: NormalizedTexts) -> pa.Table:
        """Return one row per matching (text, item) pair. The ``owner`` column holds the text index."""
        matches = [self._exact_matches(texts)]
        for diagonals, passages in self._candidates(texts):
            passages, edits, midpoints = self._align(
                texts.characters, diagonals, passages
            )
            matches.append(
                _min_edits_per_passage(
                    np.searchsorted(texts.starts, midpoints, "right") - 1,
                    passages,
                    edits,
                )
            )
        text_ids, passages, edits = _min_edits_per_passage(
            *np.concatenate(matches, axis=1)
        )
        group_starts = np.flatnonzero(run_start_mask(text_ids, self._item_at(passages)))
        items = self._item_at(passages[group_starts])
        item_passages = (
            np.maximum(
                self._ends[items] - self._starts[items] - self._tolerance.passage_chars,
                0,
            )
            + 1
        )
        stats = (
            np.diff(group_starts, append=len(text_ids)),
            item_passages,
            np.minimum.reduceat(edits, group_starts),
        )
        return pa.table(
            [text_ids[group_starts], self._item_ids.take(items), *stats], _FOUND
        )

    def _item_at(self, places: np.ndarray) -> np.ndarray:
        return np.searchsorted(self._starts, places, "right") - 1

    def _passage_lengths(self, places: np.ndarray) -> np.ndarray:
        items = self._item_at(places)
        return np.minimum(
            self._ends[items] - self._starts[items], self._tolerance.passage_chars
        )

    def _exact_matches(self, texts: NormalizedTexts) -> np.ndarray:
        """Match items too short to allow edits, returning stacked text index, passage and edit count arrays."""
        lengths = self._ends - self._starts
        patterns = defaultdict(list)
        for item in np.flatnonzero(
            (lengths > 0) & (lengths < self._tolerance.exact_below)
        ):
            patterns[
                _decode_code_points(
                    self._characters[self._starts[item] - 1 : self._ends[item] + 1]
                )
            ].append(self._starts[item])
        automaton = ahocorasick.Automaton()
        for pattern, starts in patterns.items():
            automaton.add_word(pattern, starts)
        automaton.make_automaton()
        hits = automaton.iter(_decode_code_points(texts.characters)) if patterns else ()
        match_ends, passages = (
            np.array(
                [(end - 1, passage) for end, starts in hits for passage in starts], int
            )
            .reshape(-1, 2)
            .T
        )
        return _min_edits_per_passage(
            np.searchsorted(texts.starts, match_ends, "right") - 1,
            passages,
            np.zeros_like(passages),
        )

    def _hits(self, texts: NormalizedTexts) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the diagonal and shard position of each shared q-gram, in batches that overlap by one match length."""
        slots = texts.slots(len(self._occupied).bit_length() - 1)
        text_positions = np.flatnonzero(self._occupied.view(bool).take(slots))
        slots = slots[text_positions]
        slot_starts = self._slot_starts.take(slots)
        counts = self._slot_starts.take(slots + 1) - slot_starts
        offsets, start = counts_to_offsets(counts), 0
        while start < len(text_positions):
            end = min(
                np.searchsorted(offsets, offsets[start] + _HITS_AT_ONCE)
                + self._tolerance.passage_chars,
                len(text_positions),
            )
            batch = slice(
                start,
                np.searchsorted(
                    text_positions,
                    text_positions[end - 1]
                    + self._tolerance.passage_chars
                    + self._budget,
                ),
            )
            positions = self._places.take(
                concat_ranges(slot_starts[batch], counts[batch])
            )
            yield np.repeat(text_positions[batch], counts[batch]) - positions, positions
            start = end

    def _candidates(
        self, texts: NormalizedTexts
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (band's first diagonal, passage) pairs that meet the q-gram lemma threshold."""
        tolerance, bits = self._tolerance, self._band_bits
        for diagonals, positions in self._hits(texts):
            # Pack the band into the high 32 bits and the position into the low 32, so sorting groups hits by band.
            hits = diagonals >> bits << 32 | positions
            hits = np.sort(
                np.append(
                    hits, hits[diagonals & (1 << bits) - 1 < self._budget] - (1 << 32)
                )
            )
            last_hit = np.arange(len(hits)) + self._needed.take(hits & 0xFFFFFFFF) - 1
            span_lengths = hits.take(last_hit, mode="clip") - hits + tolerance.q
            dense_hits = np.flatnonzero(
                (span_lengths <= tolerance.passage_chars) & (last_hit < len(hits))
            )

            # Passages that cover a hit and enough subsequent hits to meet the threshold start in a contiguous range.
            bands, positions = np.divmod(hits[dense_hits], 1 << 32)
            items = self._item_at(positions)
            lengths = self._passage_lengths(positions)
            starts = (bands << 32) + np.maximum(
                positions + span_lengths[dense_hits] - lengths, self._starts[items]
            )
            ends = (
                (bands << 32) + np.minimum(positions, self._ends[items] - lengths) + 1
            )
            starts, ends = starts[starts < ends], ends[starts < ends]
            starts[1:] = np.maximum(starts[1:], ends[:-1])
            bands, passages = np.divmod(concat_ranges(starts, ends - starts), 1 << 32)
            for batch_start in range(0, len(bands), _ALIGNMENTS_AT_ONCE):
                batch = slice(batch_start, batch_start + _ALIGNMENTS_AT_ONCE)
                yield bands[batch] << bits, passages[batch]

    def _align(
        self, characters: np.ndarray, diagonals: np.ndarray, passages: np.ndarray
    ) -> np.ndarray:
        """Run banded alignment and return the passages within budget, their edit distances and match midpoints."""
        width = (1 << self._band_bits) + self._budget
        lengths = self._passage_lengths(passages)
        costs = np.zeros((width, len(passages)), np.int16)
        verified = [np.zeros((3, 0), np.int64)]
        rows_done = 0
        while len(passages):
            num_rows = min(_ROWS_AT_ONCE, lengths.min() - rows_done)
            positions = (
                passages + np.arange(rows_done, rows_done + num_rows + width)[:, None]
            )
            text = characters.take(positions + diagonals, mode="clip")
            rows_done = rows_done + num_rows
            for row, expected_chars in enumerate(
                self._characters.take(positions[:num_rows])
            ):
                deletion_costs = costs[1:] + 1
                costs += text[row : row + width] != expected_chars
                np.minimum(costs[:-1], deletion_costs, out=costs[:-1])
                for insertions in (
                    1 << exponent for exponent in range(self._budget.bit_length())
                ):
                    np.minimum(
                        costs[insertions:],
                        costs[:-insertions] + insertions,
                        out=costs[insertions:],
                    )
            edits = costs.min(axis=0)
            within_budget = edits <= self._tolerance.edits(lengths)
            midpoints = passages + diagonals + costs.argmin(axis=0) + lengths // 2
            verified.append(
                np.array([passages, edits, midpoints])[
                    :, within_budget & (lengths == rows_done)
                ]
            )
            active = np.flatnonzero(within_budget & (lengths > rows_done))
            passages = passages[active]
            diagonals = diagonals[active]
            lengths = lengths[active]
            costs = costs.take(active, axis=1)
        return np.concatenate(verified, axis=1)


def build_case_folding_table() -> np.ndarray:
    """Build a lookup table mapping alphanumeric code points to lowercase and all others to a space."""
    table = np.full(sys.maxunicode + 1, _SPACE, np.uint32)
    alphanumeric = np.flatnonzero(
        np.char.isalnum(np.arange(len(table), dtype=np.uint32).view("U1"))
    )
    table[alphanumeric] = [
        ord(chr(code_point).lower()[0]) for code_point in alphanumeric.tolist()
    ]
    return table


def _decode_code_points(characters: np.ndarray) -> str:
    return np.maximum(characters, _SPACE).tobytes().decode("utf-32-le")


def _min_edits_per_passage(
    text_ids: np.ndarray, passages: np.ndarray, edits: np.ndarray
) -> np.ndarray:
    """Sort and deduplicate matches by (text, passage), keeping the minimum edit count."""
    matches = np.array([text_ids, passages, edits])[
        :, np.lexsort((edits, passages, text_ids))
    ]
    return matches[:, run_start_mask(matches[0], matches[1])]
