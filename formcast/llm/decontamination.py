"""Benchmark decontamination by latent semantic retrieval and alignment.

1. All passages count for the TF-IDF weights of hashed words and for the small
   latent space, which a randomised singular value decomposition of them gives.
   Tasks add up their passages at random; only sums whose size is that of the
   model reach the driver.
2. Every passage of every document is projected into that space and compared
   with all benchmark items by cosine. Similar pairs are candidates, as is every
   place that shares a run of words with an item: what surrounds a passage that
   very many documents copy outweighs its own common words.
3. A candidate counts if its longest common word subsequence with the item
   covers most of the item. If it covers less than nearly all, as in a
   paraphrase, the item's answer must be there as well.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formcast.llm.text import Block, Words, blocks, find_words, mix, windows
from formcast.llm.work import WorkFolder, split_by_keys

BITS = 14
STEP = 16
SPAN = 2 * STEP
COMMON_WEIGHT = 0.05
RUN = 8
RUN_BITS = 20
PASSAGE_COLUMNS = ["codes", "lengths"]
ITEMS_AT_ONCE = 20_000
PARTS_AT_ONCE = 256
SKETCH_ROWS = 256
CACHED_STEPS = 256
CANDIDATES_AT_ONCE = 8_192


class LatentSpace:
    """TF-IDF of hashed words projected to a few equally scaled dimensions."""

    def __init__(self, idf: np.ndarray):
        self.idf = idf
        self.words = np.zeros((len(idf), 0), np.float32)

    def project(self, hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Sum of the weighted words from each start to the next."""
        code = (hashes >> np.uint64(64 - BITS)).astype(np.int64)
        lengths = np.diff(starts, append=len(hashes))
        sums = np.zeros((len(starts), self.words.shape[1]), np.float32)
        # A few steps at a time, so that their sums stay in the processor's cache.
        for first in range(0, len(starts), CACHED_STEPS):
            own = slice(first, first + CACHED_STEPS)
            start, length, total = starts[own], lengths[own], sums[own]
            for i in range(int(length.max())):
                if (length > i).all():
                    total += self.words[code[start + i]]
                else:
                    longer = np.flatnonzero(length > i)
                    total[longer] += self.words[code[start[longer] + i]]
        return sums


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-9)


def steps_of(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """First word and row of each step of STEP words; a row's last step may be shorter."""
    counts = words.counts()
    n = -(-counts // STEP)
    row = np.repeat(np.arange(len(counts)), n)
    return words.first[row] + (np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)) * STEP, row


def _passage_words(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashed words of each passage of SPAN words, passage by passage, and where each passage starts.

    A text's last passage has the words that are left.
    """
    place = np.arange(len(words.hashes)) - np.repeat(words.first[:-1], words.counts())
    passage = np.cumsum(place % SPAN == 0)
    both = passage << BITS | (words.hashes >> np.uint64(64 - BITS)).astype(np.int64)
    # Half as wide numbers sort in half the time.
    both = np.sort(both.astype(np.int32) if both[-1:].max(initial=0) < 1 << 31 else both).astype(np.int64)
    both = both[np.diff(both, prepend=-1) != 0]
    return both & (1 << BITS) - 1, np.flatnonzero(np.diff(both >> BITS, prepend=-1))


def _passages(texts: DataFrame) -> DataFrame:
    """Distinct hashed words of all passages and their number in each passage, as bytes; a row has many passages."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(0)):
                codes, starts = _passage_words(find_words(block, lower=True))
                if len(starts):
                    found = codes.astype(np.uint16), np.diff(starts, append=len(codes)).astype(np.uint8)
                    yield pa.RecordBatch.from_arrays([pa.array([x.tobytes()], pa.binary()) for x in found], names=PASSAGE_COLUMNS)

    return texts.select(F.col("text").cast("string")).mapInArrow(run, ", ".join(f"{c} binary" for c in PASSAGE_COLUMNS))


def _read_passages(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashed words and where each passage starts, for each row that ``_passages`` made."""
    for codes, lengths in zip(*batch.columns, strict=True):
        lengths = np.frombuffer(lengths.as_buffer(), np.uint8).astype(np.int64)
        yield np.frombuffer(codes.as_buffer(), np.uint16), np.cumsum(lengths) - lengths


def _summed(rows: DataFrame, parts) -> np.ndarray:
    """Sum over all tasks of the matrices that parts(batch) yields; Spark adds it up in slices of rows."""
    slices = 64

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for own in parts(batch):
                if total is None:
                    total = own
                else:
                    total += own
        if total is not None:
            cut = [x.astype(np.float32).tobytes() for x in np.array_split(total, slices)]
            yield pa.RecordBatch.from_arrays([pa.array(range(slices), pa.int64()), pa.array(cut, pa.binary())], names=["slice", "sums"])

    def add(table: pa.Table) -> pa.Table:
        sums = sum(np.frombuffer(x.as_buffer(), np.float32).astype(np.float64) for x in table.column("sums"))
        return pa.table({"slice": table.column("slice").slice(0, 1), "sums": pa.array([sums.astype(np.float32).tobytes()], pa.binary())})

    found = rows.mapInArrow(run, "slice long, sums binary").groupBy("slice").applyInArrow(add, "slice long, sums binary").collect()
    return np.concatenate([np.frombuffer(r.sums, np.float32) for r in sorted(found, key=lambda r: r.slice)]) if found else np.zeros(0)


def word_frequencies(texts: DataFrame) -> np.ndarray:
    """In how many passages of all texts each hashed word is, and last the number of passages; empty without passages.

    Takes rows with a ``text``, or the passages already made of them.
    """

    def parts(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for codes, starts in _read_passages(batch):
            yield np.append(np.bincount(codes, minlength=1 << BITS), len(starts))

    return _summed(texts if texts.columns == PASSAGE_COLUMNS else _passages(texts), parts)


def fit_latent_space(passages: DataFrame, dimensions: int = 128, common: float = 0.02) -> LatentSpace | None:
    """Randomised SVD of the TF-IDF vectors, of length one, of all passages; None without passages.

    Every vector goes into one of SKETCH_ROWS random sums, whose main directions
    are about those of all vectors, so one pass over any number of them is enough.
    Words in more than ``common`` of all passages tell them apart too little and weigh next to nothing beside
    others, yet a text that has only such words still gets a vector.
    """
    counted = word_frequencies(passages)
    if not len(counted):
        return None
    df, n = counted[:-1].astype(np.float64), float(counted[-1])
    space = LatentSpace(np.where(df > max(common * n, 5), COMMON_WEIGHT, np.log((n + 1) / (df + 1)) + 0.1).astype(np.float32))

    def norms(codes: np.ndarray, starts: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(np.add.reduceat(space.idf[codes] ** 2, starts), 1e-6))

    def random_sums(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        """Every passage's vector, with a random sign, added to a random one of SKETCH_ROWS rows."""
        for codes, starts in _read_passages(batch):
            rng = np.random.default_rng(codes[:1024])
            row, sign = rng.integers(0, SKETCH_ROWS, len(starts)), rng.choice([-1.0, 1.0], len(starts))
            lengths = np.diff(starts, append=len(codes))
            weights = space.idf[codes] * np.repeat(sign / norms(codes, starts), lengths)
            yield np.bincount(np.repeat(row << BITS, lengths) | codes, weights, SKETCH_ROWS << BITS).astype(np.float32)

    sums = _summed(passages, random_sums).reshape(SKETCH_ROWS, -1).astype(np.float64)
    values, turn = np.linalg.eigh(sums @ sums.T)
    values, turn = values[::-1][:dimensions], turn[:, ::-1][:, :dimensions]
    # Equal scale in all dimensions, so that themes shared by many passages don't hide what one says.
    scale = 1 / np.maximum(values, values[0] * 1e-6 + 1e-12)
    space.words = (sums.T @ (turn * scale) * space.idf[:, None]).astype(np.float32)
    return space


def common_subsequence(item: list[int], other: list[int]) -> int:
    """Length of the longest common subsequence, by bit-parallel dynamic programming."""
    places: dict[int, int] = {}
    for i, word in enumerate(item):
        places[word] = places.get(word, 0) | 1 << i
    full = (1 << len(item)) - 1
    state = full
    for word in other:
        if match := state & places.get(word, 0):
            state = (state + match | state - match) & full
    return len(item) - state.bit_count()


class Items:
    """Benchmark items ready for search: words, answers, runs of words, and the latent vectors of their parts."""

    def __init__(self, rows: list, space: LatentSpace, answer_words: int):
        self.ids, self.words, self.answers, vectors, self.owner = [], [], [], [], []
        runs: dict[int, list] = {}
        for item, text, answer in rows:
            found = find_words(next(blocks(pa.array([text]))), lower=True) if text else None
            if found is None or not len(found.hashes):
                continue
            words, width = found.hashes, min(RUN, len(found.hashes))
            hashes, at = windows(found, width)
            runs.setdefault(width, []).append((hashes, np.full(len(at), len(self.ids)), at))
            told = find_words(next(blocks(pa.array([answer]))), lower=True).hashes if answer else words[-answer_words:]
            starts = np.arange(0, max(len(words) - SPAN // 2, 1), SPAN)
            vectors.append(space.project(words, starts))
            self.owner += [len(self.ids)] * len(starts)
            self.ids.append(item)
            self.words.append(words)
            self.answers.append(told)
        self.vectors = _unit(np.concatenate(vectors)) if vectors else np.zeros((0, space.words.shape[1]), np.float32)
        self.owner = np.array(self.owner, np.int64)
        self.vocabulary = np.unique(np.concatenate([np.zeros(1, np.uint64), *self.words, *self.answers]))
        # Which item has which word, as bits that may also be set for others.
        owner = np.repeat(np.arange(len(self.ids)), [len(x) for x in self.words]) if self.ids else np.zeros(0, np.int64)
        self.has = np.zeros(1 << max(16, (64 * len(owner)).bit_length()), bool)
        self.has[self._place(owner, self.number(np.concatenate([np.zeros(0, np.uint64), *self.words])))] = True
        self.lengths = np.array([len(x) for x in self.words], np.int64)
        self.runs = {}
        for width, parts in runs.items():
            hashes, item, at = (np.concatenate(x) for x in zip(*parts, strict=True))
            order, listed = np.argsort(hashes, kind="stable"), np.zeros(1 << RUN_BITS, bool)
            listed[hashes >> np.uint64(64 - RUN_BITS)] = True
            self.runs[width] = listed, hashes[order], item[order], at[order]

    def number(self, hashes: np.ndarray) -> np.ndarray:
        """Place of each word in the items' vocabulary; 0 for words that no item has."""
        at = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        return np.where(self.vocabulary[at] == hashes, at, 0)

    def _place(self, item: np.ndarray, number: np.ndarray) -> np.ndarray:
        return (mix((item << 32 | number).astype(np.uint64)) & np.uint64(len(self.has) - 1)).astype(np.int64)

    def shared_words(self, item: np.ndarray, numbers: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """For each candidate, how many of the words from low to high its item has, or a few more."""
        found = [np.zeros(0, np.int64)]
        for first in range(0, len(item), CANDIDATES_AT_ONCE):
            own = slice(first, first + CANDIDATES_AT_ONCE)
            lengths = high[own] - low[own]
            begin = np.cumsum(lengths) - lengths
            word = numbers[np.arange(lengths.sum()) + np.repeat(low[own] - begin, lengths)]
            shared = self.has[self._place(np.repeat(item[own], lengths), word)] & (word > 0)
            found.append(np.add.reduceat(shared, begin, dtype=np.int64))
        return np.concatenate(found)

    def shared_runs(self, words: Words) -> np.ndarray:
        """Distinct (item, row, word at which the item would begin) of all runs that the rows share with items.

        A run has RUN words, or all words of a shorter item.
        """
        found = [np.zeros((0, 3), np.int64)]
        for width, (listed, known, item, place) in self.runs.items():
            hashes, at = windows(words, width)
            maybe = np.flatnonzero(listed[hashes >> np.uint64(64 - RUN_BITS)])
            hashes, at = hashes[maybe], at[maybe]
            first = np.searchsorted(known, hashes)
            uses = np.searchsorted(known, hashes, "right") - first
            entry = np.arange(uses.sum()) + np.repeat(first - np.cumsum(uses) + uses, uses)
            at = np.repeat(at, uses)
            row = np.searchsorted(words.first, at, "right") - 1
            found.append(np.stack([item[entry], row, np.maximum(at - place[entry], words.first[row])], axis=1))
        return np.unique(np.concatenate(found), axis=0)


def search_block(block: Block, space: LatentSpace, items: Items, cosine: float, covered: float, copied: float) -> list[tuple]:
    """(row, item, cosine, covered share, first word, last word) of the best passage of each contaminated pair."""
    words = find_words(block, lower=True)
    starts, row = steps_of(words)
    if not len(starts) or not len(items.ids):
        return []
    sums = space.project(words.hashes, starts)
    inside = np.append(row[1:] == row[:-1], False)
    sums[:-1][inside[:-1]] += sums[1:][inside[:-1]]
    best: dict[tuple[int, int], tuple] = {}
    unit = _unit(sums)
    numbers = items.number(words.hashes)
    first_step, first_part = np.searchsorted(row, np.arange(len(block))), np.searchsorted(items.owner, np.arange(len(items.ids) + 1))
    # Item, 0 for a shared run, row, step, and where the item would begin if a shared run tells.
    candidates = []
    for item, text, begin in items.shared_runs(words).tolist():
        candidates.append((item, 0, text, int(first_step[text]) + (begin - int(words.first[text])) // STEP, begin))
    for part in range(0, len(items.owner), PARTS_AT_ONCE):
        at, near = np.nonzero(unit @ items.vectors[part : part + PARTS_AT_ONCE].T >= cosine)
        item = items.owner[part + near]
        low = np.maximum(words.first[row[at]], starts[at] - items.lengths[item])
        high = np.minimum(words.first[row[at] + 1], starts[at] + SPAN + items.lengths[item])
        kept = np.flatnonzero(items.shared_words(item, numbers, low, high) >= covered * items.lengths[item])
        candidates += [(i, 1, t, a, None) for i, t, a in zip(item[kept].tolist(), row[at[kept]].tolist(), at[kept].tolist(), strict=True)]
    # By item, so that its words are marked once for all of its candidates; shared runs first, as they find whole copies.
    candidates.sort(key=lambda c: c[:2])
    marked, current = np.zeros(len(items.vocabulary), bool), -1
    for item, _, text, at, begin in candidates:
        key = text, item
        if key in best and best[key][3] == 1:
            continue
        if item != current:
            current, own, answer = item, items.number(items.words[item]), items.number(items.answers[item])
            marked[:] = False
            marked[own] = True
            marked[0] = False
        low = max(int(words.first[text]), int(starts[at]) - len(own))
        high = min(int(words.first[text + 1]), int(starts[at]) + SPAN + len(own))
        near = numbers[low:high]
        # As long as the item, with a tenth more for inserted words.
        width = len(own) + max(2, len(own) // 10)
        if begin is None:
            shared = np.flatnonzero(marked[near])
            if len(shared) < covered * len(own):
                continue
            # The densest stretch.
            ends = np.searchsorted(shared, shared + width)
            begin = low + int(shared[int(np.argmax(ends - np.arange(len(shared))))])
        stretch = numbers[begin : min(begin + width, high)]
        if np.count_nonzero(marked[stretch]) < covered * len(own):
            continue
        share = common_subsequence(own.tolist(), stretch.tolist()) / len(own)
        answered = np.isin(answer, near).mean() >= 0.5 if len(answer) else True
        if share >= copied or share >= covered and answered:
            near_item = float((items.vectors[first_part[item] : first_part[item + 1]] @ unit[at]).max())
            found = (*key, near_item, share, *(begin - int(words.first[text]) + n for n in (0, len(stretch))))
            if key not in best or found[3] > best[key][3]:
                best[key] = found
    return list(best.values())


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    cosine: float = 0.4,
    covered: float = 0.6,
    copied: float = 0.85,
    answer_words: int = 5,
) -> DataFrame:
    """Documents that hold a benchmark item, word for word or paraphrased.

    ``documents`` needs ``doc_id`` and ``text``; ``benchmark`` needs ``item_id``
    and ``text``, and may have ``answer``; without one, an item's last
    ``answer_words`` words serve as its answer. Other columns are ignored.
    Returns one row per document row and item found in it: ``doc_id``,
    ``item_id``, ``cosine``, ``covered`` (share of the item's words in the common
    subsequence), and ``first_word`` and ``end_word`` of the passage.

    Word weights and the latent space come from all documents, and the search
    covers every document and item, in passes of 20,000 items. Null and empty
    texts hold nothing, and empty items are found nowhere.
    """
    work = WorkFolder(documents.sparkSession, "decontamination")
    space = fit_latent_space(work.save(_passages(documents)))
    schema = "doc_id long, item_id long, cosine double, covered double, first_word long, end_word long"
    if space is None:
        return documents.sparkSession.createDataFrame([], schema)
    answer = F.col("answer") if "answer" in benchmark.columns else F.lit(None)
    listed = benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("string"), answer.cast("string").alias("answer"))
    passes = listed.count() // ITEMS_AT_ONCE + 1
    rows = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    found = None
    for number in range(passes):
        chosen = listed.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == number).collect()
        known = documents.sparkSession.sparkContext.broadcast((space, Items(chosen, space, answer_words)))

        def run(batches: Iterator[pa.RecordBatch], known=known) -> Iterator[pa.RecordBatch]:
            space, items = known.value
            for batch in batches:
                for block in blocks(batch.column(1)):
                    hits = search_block(block, space, items, cosine, covered, copied)
                    at, item, *rest = zip(*hits, strict=True) if hits else [[]] * 6
                    docs = batch.column(0).take(pa.array([block.first + i for i in at], pa.int64()))
                    kinds = pa.float64(), pa.float64(), pa.int64(), pa.int64()
                    values = [pa.array(x, k) for x, k in zip(rest, kinds, strict=True)]
                    yield pa.RecordBatch.from_arrays(
                        [docs, pa.array([items.ids[i] for i in item], pa.int64()), *values],
                        names=["doc_id", "item_id", "cosine", "covered", "first_word", "end_word"],
                    )

        own = rows.mapInArrow(run, schema)
        found = own if found is None else found.unionByName(own)
    return found


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents without those that hold a benchmark item; rows without an id stay."""
    leaks = find_contamination(documents, benchmark).where("doc_id is not null").select("doc_id").distinct()
    leaks = WorkFolder(documents.sparkSession, "contaminated").save(leaks)
    # As one column, so that no column of the documents clashes with the key.
    whole = documents.select(F.struct("*").alias("document"), F.xxhash64(F.col("doc_id").cast("long")).alias("key"))
    clean, maybe = split_by_keys(whole, "key", leaks.select(F.xxhash64("doc_id")))
    maybe = maybe.join(leaks, F.col("document.doc_id") == leaks.doc_id, "left_anti")
    return clean.unionByName(maybe).select("document.*")
