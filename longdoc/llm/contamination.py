"""Benchmark passages inside documents, found within an edit distance.

Comparing every item with every place of every document is out of question, and
edits shift words, so places can't be hashed as they are. A random walk mends
that: at each step the word under the walker decides, by one of its hash bits,
whether the walker moves on. The words seen form a longer sequence. Two texts a
few edits apart see the same words at most steps, since the walkers fall into
step again after an edit. Tables keyed by the words at a few sampled steps then
bring an item and its edited copies together; tables with different
steps are added until nearly all edited copies are found. A hit counts once the exact edit distance confirms it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from longdoc.llm.tables import read
from longdoc.llm.words import LETTERS_AND_DIGITS, mix, text_slices, word_hashes

LEAST_WORDS = 8
MOST_EDITS = 0.2
# Share of copies with as many edits as allowed that the tables have to find.
RECALL = 0.97
MOST_TABLES = 32
_TRIED_COPIES = 200
# Ranges of item lengths by their least, and how many steps of a walk make a key.
_LENGTHS = ((0, 3), (6, 4), (12, 5), (20, 6))
_BLOCK_BYTES = 2 << 20
_MARKS = 1024


def _walk(words: np.ndarray, n: int, steps: int) -> np.ndarray:
    """How far the walker has come at each step, from each of the first ``n`` words."""
    moved = np.zeros((steps, n), dtype=np.uint8)
    bits = np.ascontiguousarray(words).view(np.uint8).reshape(-1, 8)
    place = np.arange(n, dtype=np.int32)
    for step in range(1, steps):
        byte, bit = divmod(step - 1, 8)
        moves = (bits[:, byte] >> np.uint8(bit) & np.uint8(1))[place]
        place += moves
        np.add(moved[step - 1], moves, out=moved[step])
    return moved


def _edited(words: np.ndarray, edits: int, random: np.random.Generator) -> np.ndarray:
    """A copy of ``words`` with random words replaced, dropped and put in."""
    copy = words.tolist()
    for kind in random.integers(0, 3, edits):
        at, new = int(random.integers(0, len(copy))), int(random.integers(0, 1 << 63))
        copy[at : at + (kind != 1)] = [new] if kind != 2 else []
    return np.array(copy, dtype=np.uint64)


@dataclass
class _Table:
    """Items keyed by the words at the sampled steps of the walks that start inside them."""

    steps: np.ndarray
    keys: np.ndarray
    item: np.ndarray
    offset: np.ndarray
    seen: list[np.ndarray] = field(default_factory=list)


def _key(columns: list[np.ndarray]) -> np.ndarray:
    key = np.zeros(len(columns[0]), dtype=np.uint64)
    for column in columns:
        key = mix(key + column)
    return key


class ItemIndex:
    """Hash tables over benchmark items given as arrays of word hashes."""

    def __init__(self, items: list[np.ndarray], least_words: int = LEAST_WORDS, seed: int = 5) -> None:
        self.items = items
        self.lengths = np.array([len(words) for words in items], dtype=np.int64)
        # For each item, which of a thousand hash values its words have.
        self.marks = np.zeros((len(items), _MARKS), dtype=bool)
        for k, words in enumerate(items):
            self.marks[k, words % np.uint64(_MARKS)] = True
        random = np.random.default_rng(seed)
        self.tables: list[_Table] = []
        self.steps = 0
        sought = [k for k, words in enumerate(items) if len(words) >= max(1, least_words)]
        # Short items have few words to go by, so each range of lengths gets tables of its own.
        for (low, samples), (high, _) in zip(_LENGTHS, [*_LENGTHS[1:], (np.inf, 0)], strict=True):
            own = [k for k in sought if low <= len(items[k]) < high]
            if own:
                self._add_tables(own, samples, random)

    def _add_tables(self, own: list[int], samples: int, random: np.random.Generator) -> None:
        """Add tables for some items until these find nearly all of some made-up copies.

        A walk starts at every word of an item, so an edit only spoils the walks
        that come across it.
        """
        most_steps = 3 * samples
        self.steps = max(self.steps, most_steps)
        filler = np.zeros(most_steps, dtype=np.uint64)
        words = np.concatenate([part for k in own for part in (self.items[k], filler)])
        lengths = self.lengths[own]
        begins = np.cumsum(lengths + most_steps) - lengths - most_steps
        offset = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        at = np.repeat(begins, lengths) + offset
        item = np.repeat(np.array(own), lengths)
        moved = _walk(words, len(words) - most_steps, most_steps)

        # The hardest to find are those with the fewest words to an edit.
        edits = (MOST_EDITS * lengths).astype(np.int64)
        hardest = np.argsort(lengths / (edits + 1), kind="stable")[:_TRIED_COPIES]
        tried = np.array(own)[hardest]
        copies = [_edited(self.items[k], n, random) for k, n in zip(tried, edits[hardest], strict=True)]
        copied = np.concatenate([part for copy in copies for part in (copy, filler)])
        copy_of = np.repeat(np.arange(len(copies)), [len(copy) + most_steps for copy in copies])[: len(copied) - most_steps]
        walked = _walk(copied, len(copy_of), most_steps)
        found = np.zeros(len(copies), dtype=bool)
        everywhere = np.arange(len(copy_of))
        for _ in range(MOST_TABLES):
            # One or two steps apart, the walker has mostly reached another word.
            sampled = np.cumsum(np.concatenate((random.integers(0, 2, 1), random.integers(1, 4, samples - 1))))
            sampled = np.minimum(sampled, most_steps - 1)
            # Walks that leave the item tell nothing about it.
            inside = np.flatnonzero(offset + moved[sampled[-1]][at] < self.lengths[item])
            columns = [words[at[inside] + moved[step][at[inside]]] for step in sampled]
            keys = _key(columns)
            order = np.argsort(keys, kind="stable")
            table = _Table(sampled, keys[order], item[inside][order], offset[inside][order])
            for column in columns:
                seen = np.zeros(1 << 16, dtype=bool)
                seen[column >> np.uint64(48)] = True
                table.seen.append(seen)
            self.tables.append(table)
            seen_keys = _key([copied[everywhere + walked[step]] for step in sampled])
            # A copy counts as found where it shares a key with its own item.
            hit = np.isin(mix(seen_keys + tried[copy_of].astype(np.uint64)), mix(keys + item[inside].astype(np.uint64)))
            found |= np.bincount(copy_of[hit], minlength=len(copies)).astype(bool)
            if found.mean() >= RECALL:
                break

    def candidates(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(word at which an item may start, item) over a run of texts, each pair once."""
        if not self.tables or not len(words):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        padded = np.concatenate((words, np.zeros(self.steps + 1, dtype=np.uint64)))
        moved = _walk(padded, len(words), self.steps)
        short = (padded >> np.uint64(48)).astype(np.uint16)
        everywhere = np.arange(len(words), dtype=np.int32)
        found = []
        for table in self.tables:
            # The step whose words are rarest here leaves the fewest places to look at the others.
            tests = sorted(zip(table.steps, table.seen, strict=True), key=lambda t: t[1][short[::97]].mean())
            step, seen = tests[0]
            left = np.flatnonzero(seen[short[everywhere + moved[step]]])
            for step, seen in tests[1:]:
                left = left[seen[short[left + moved[step][left]]]]
            key = _key([padded[left + moved[step][left]] for step in table.steps])
            low, high = np.searchsorted(table.keys, key), np.searchsorted(table.keys, key, side="right")
            hits = high - low
            slot = np.repeat(low - np.cumsum(hits) + hits, hits) + np.arange(hits.sum())
            found.append((np.repeat(left, hits) - table.offset[slot]) * len(self.items) + table.item[slot])
        return np.divmod(np.unique(np.concatenate(found)), len(self.items))

    def _plausible(self, starts: np.ndarray, items: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Whether the words around each candidate include enough that may be the item's."""
        lengths = self.lengths[items]
        most = (MOST_EDITS * lengths).astype(np.int64)
        marks = (words % np.uint64(_MARKS)).astype(np.int64)
        low, high = np.maximum(starts - most, 0), np.minimum(starts + lengths + most, len(words))
        shared = np.zeros(len(starts), dtype=np.int64)
        for k in range(int((high - low).max(initial=0))):
            at = np.minimum(low + k, high - 1)
            shared += self.marks[items, marks[at]] & (low + k < high)
        return shared >= lengths - most

    def hits(self, words: np.ndarray, first: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """(text, item, edit distance, word at which the match begins to be looked for), best per text and item."""
        starts, items = self.candidates(words)
        plausible = self._plausible(starts, items, words)
        starts, items = starts[plausible], items[plausible]
        # Where an item's first words are missing, its start lies in the text before. A text that holds enough
        # of the item fills more than half of the words looked at, so it covers their middle.
        most = (MOST_EDITS * self.lengths[items]).astype(np.int64)
        low, high = np.maximum(starts - most, 0), np.minimum(starts + self.lengths[items] + most, len(words))
        text = np.searchsorted(first, (low + high) // 2, side="right") - 1
        best: dict[tuple[int, int], tuple[int, int]] = {}
        for at, item, t in zip(starts.tolist(), items.tolist(), text.tolist(), strict=True):
            wanted = self.items[item]
            most = int(MOST_EDITS * len(wanted))
            known = best.get((t, item))
            if known and known[0] == 0:
                continue
            low, high = max(at - most, first[t]), min(at + len(wanted) + most, first[t + 1])
            part = words[low:high]
            there = set(part.tolist())
            if sum(word in there for word in wanted.tolist()) < len(wanted) - most:
                continue
            distance = edits_to_best_part(wanted, part)
            if distance <= most and (known is None or distance < known[0]):
                best[t, item] = (distance, int(max(at, first[t]) - first[t]))
        for (t, item), (distance, at) in best.items():
            yield t, item, distance, at


def edits_to_best_part(item: np.ndarray, text: np.ndarray) -> int:
    """Fewest word insertions, deletions and replacements that turn ``item`` into some part of ``text``."""
    column = np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, dtype=np.int64)
    for word in item:
        new = row + 1
        np.minimum(new[1:], row[:-1] + (text != word), out=new[1:])
        row = np.minimum.accumulate(new - column) + column
    return int(row.min())


def _words(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    for row, data, offsets in text_slices(pc.utf8_lower(column)):
        hashes, _, first = word_hashes(data, offsets, LETTERS_AND_DIGITS)
        yield row, hashes, first


def _item_blocks(benchmark: DataFrame, least_words: int) -> Iterator[tuple[list[int], ItemIndex]]:
    """Indexes over the benchmark, each over about 2 MB of its texts."""
    items = benchmark.where("text is not null").select(F.col("item_id").cast("long").alias("item_id"), "text")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // _BLOCK_BYTES)
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).orderBy("item_id", "text").toArrow()
        hashes: list[np.ndarray] = []
        for _, words, first in _words(part.column("text").combine_chunks()):
            hashes += [words[a:b] for a, b in zip(first[:-1], first[1:], strict=True)]
        yield part.column("item_id").to_pylist(), ItemIndex(hashes, least_words)


def contaminated(docs: DataFrame, benchmark: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """Benchmark items that occur in documents, in full and nearly word for word.

    ``docs(doc_id, text)`` is searched for every item of
    ``benchmark(item_id, text)``. Returns ``doc_id``, ``item_id``, ``edits`` (of
    words, at most a fifth of the item's) and ``at_word`` (about where in the
    document), once for each document row and item. Words are runs of letters
    and digits; case and punctuation don't count. Items of fewer than
    ``least_words`` words occur by chance and are not searched for; null texts hold nothing.
    Other columns are ignored. The benchmark travels to the tasks in blocks of
    bounded size, one pass over the documents for each.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    schema = "doc_id long, item_id long, edits int, at_word int"
    found = docs.sparkSession.createDataFrame([], schema)
    for ids, index in _item_blocks(benchmark, least_words):
        shared = docs.sparkSession.sparkContext.broadcast((ids, index))

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            ids, index = shared.value
            for batch in batches:
                for row, words, first in _words(batch.column("text")):
                    hits = list(index.hits(words, first))
                    if hits:
                        text, item, edits, at = (list(c) for c in zip(*hits, strict=True))
                        yield pa.RecordBatch.from_arrays(
                            [
                                batch.column("doc_id").take(pa.array([row + t for t in text])),
                                pa.array([ids[i] for i in item], type=pa.int64()),
                                pa.array(edits, type=pa.int32()),
                                pa.array(at, type=pa.int32()),
                            ],
                            names=["doc_id", "item_id", "edits", "at_word"],
                        )

        found = found.unionByName(docs.mapInArrow(search, schema))
    return found


def without_benchmark_text(docs: DataFrame, benchmark: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """The documents that hold no benchmark item; all columns pass through.

    Rows are judged where they are read, so nothing is shuffled.
    """
    for _, index in _item_blocks(benchmark, least_words):
        shared = docs.sparkSession.sparkContext.broadcast(index)

        def clean(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                stays = np.ones(len(batch), dtype=bool)
                for row, words, first in _words(batch.column("text")):
                    for text, _, _, _ in shared.value.hits(words, first):
                        stays[row + text] = False
                yield batch.filter(pa.array(stays))

        docs = docs.mapInArrow(clean, docs.schema)
    return docs


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Items of the ``benchmark`` table in the ``documents`` table."""
    return contaminated(read(spark, root, "documents"), read(spark, root, "benchmark"))
