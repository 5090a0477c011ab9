"""Similarity join of documents on their word n-grams, with exact Jaccard tests.

1. Each text becomes its set of distinct hashed shingles (runs of ``width``
   words, A-Z lower-cased). Equal sets form one class, so copies cost nothing
   further, however many there are.
2. Each class gets PartEnum signatures (``partenum``). Two classes whose
   Jaccard similarity reaches the threshold share at least one.
3. Classes of neighbouring sizes that share signatures, directly or through
   others, form a candidate group. Groups are cut into blocks of bounded size,
   and every pair of blocks is compared exactly in a task of its own, which
   returns only as many links as join its members.
4. The links' connected components are the groups of similar documents.

No pair of documents is ever written out, and no group is capped: a larger
group means more pairs of blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formcast.llm.graph import connected_components
from formcast.llm.partenum import band_ends, signatures
from formcast.llm.text import blocks, find_words, mix, shingle_sets
from formcast.llm.work import WorkFolder, split_by_keys

BLOCK_SHINGLES = 1_000_000


def _class_of(own: np.ndarray) -> int:
    """Hash of a whole set, which stands for its class, as a signed 64-bit value."""
    return int(mix(own.sum(dtype=np.uint64, keepdims=True) + mix(np.array([len(own)], np.uint64)))[0].astype(np.int64))


def _signed(rows: DataFrame, width: int, percent: int) -> DataFrame:
    """Per document: its class, set size and size band, and the class's signatures once per task.

    The lowest bit of a signature is that of the band group it belongs to.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ends, known = np.array(band_ends(percent)), set()
        for batch in batches:
            ids, rows, texts = batch.columns
            for block in blocks(texts):
                sets = shingle_sets(find_words(block, lower=True), width)
                classes = [_class_of(s) if len(s) else None for s in sets]
                signs = []
                for name, own in zip(classes, sets, strict=True):
                    signs.append(signatures(own, percent).astype(np.int64) if name not in known else np.zeros(0, np.int64))
                    known.add(name)
                sizes = np.array([len(s) for s in sets], np.int64)
                yield pa.RecordBatch.from_arrays(
                    [
                        ids.slice(block.first, len(block)),
                        rows.slice(block.first, len(block)),
                        pa.array(classes, pa.int64()),
                        pa.array(sizes),
                        pa.array(np.searchsorted(ends, sizes).astype(np.int64)),
                        pa.ListArray.from_arrays(
                            np.cumsum([0, *map(len, signs)]).astype(np.int32), np.concatenate([np.zeros(0, np.int64), *signs])
                        ),
                    ],
                    names=["doc_id", "row", "class", "n_shingles", "band", "signatures"],
                )

    schema = "doc_id long, row long, class long, n_shingles long, band long, signatures array<long>"
    return rows.mapInArrow(run, schema)


def linked_pairs(names: np.ndarray, sets: list[np.ndarray], side: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that join all sets with Jaccard >= percent / 100 into their components.

    ``side`` tells the two blocks of a task apart (0 and 1); with both present,
    only pairs across the blocks are compared. Shingles of one set alone cannot
    be shared and are left out of the comparison.
    """
    sizes = np.array([len(s) for s in sets], np.int64)
    _, feature, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(sets)), sizes)
    shared = uses[feature] > 1
    feature, owner = feature[shared], owner[shared]
    first = np.searchsorted(owner, np.arange(len(sets) + 1))
    by_feature = np.argsort(feature, kind="stable")
    holders = owner[by_feature]
    begins = np.searchsorted(feature[by_feature], np.arange(len(uses) + 1))
    group = np.arange(len(sets))
    links = []
    across = bool(side.any()) and not bool(side.all())
    for i in range(len(sets)):
        if across and side[i]:
            continue
        own = feature[first[i] : first[i + 1]]
        lengths = begins[own + 1] - begins[own]
        if not len(own):
            continue
        at = np.arange(lengths.sum()) + np.repeat(begins[own] - np.cumsum(lengths) + lengths, lengths)
        common = np.bincount(holders[at], minlength=len(sets))
        near = 100 * common >= percent * (sizes + sizes[i] - common)
        near &= (side == 1) if across else (np.arange(len(sets)) > i)
        for j in np.flatnonzero(near & (group != group[i])):
            if group[j] != group[i]:
                links.append((int(names[i]), int(names[j])))
                group[group == group[j]] = group[i]
    return links


def _signature_links(nodes: DataFrame) -> DataFrame:
    """Link all nodes of a signature with the least one.

    Rows are dealt by signature once, and that exchange serves both the least node
    and the join that brings it back. Either streams its rows, so a signature that
    very many texts share is never held in memory; and as each text has hundreds
    of signatures, one of them is never more than a small share of all rows.
    """
    dealt = nodes.repartition("signature")
    least = dealt.groupBy("signature").agg(F.min("node").alias("least"), F.max("node").alias("most"))
    least = least.where("least != most").select("signature", "least")
    return dealt.join(least.hint("shuffle_hash"), "signature").where("node != least").select("node", "least")


def _candidate_groups(signed: DataFrame, classes: DataFrame, work: WorkFolder) -> DataFrame:
    """Classes by candidate group (``component``); a class can be in one group for each of two size bands."""
    of_band = F.expr("if(pmod(signature, 2) = band % 2, band, band - 1)")
    nodes = signed.select("class", "band", F.explode("signatures").alias("signature")).select(
        "signature", F.xxhash64("class", of_band).alias("node")
    )
    groups = connected_components(_signature_links(nodes), work)
    return (
        classes.withColumn("group", F.explode(F.array(F.col("band") - 1, F.col("band"))))
        .withColumn("node", F.xxhash64("class", "group"))
        .join(groups, "node")
        .select("class", "row", "n_shingles", "component")
    )


def _links(members: DataFrame, width: int, percent: int) -> DataFrame:
    """Compare the texts of each (group, left, right) pair of blocks."""

    def run(table: pa.Table) -> pa.Table:
        names, first = np.unique(table.column("class").to_numpy(), return_index=True)
        own, block = table.take(pa.array(first)), table.column("block").to_numpy()[first]
        sets = [s for part in blocks(own.column("text")) for s in shingle_sets(find_words(part, lower=True), width)]
        left = table.column("left")[0].as_py()
        links = linked_pairs(names, sets, (block != left).astype(np.int8), percent) if len(sets) > 1 else []
        return pa.table([pa.array([x[0] for x in links], pa.int64()), pa.array([x[1] for x in links], pa.int64())], names=["a", "b"])

    return members.groupBy("component", "left", "right").applyInArrow(run, "a long, b long")


def _row_key(doc_id: str, text: str) -> Column:
    """Tells texts apart that have the same doc_id."""
    return F.xxhash64(F.col(doc_id).cast("long"), F.col(text).cast("string"))


def similar_documents(
    documents: DataFrame, width: int = 5, percent: int = 80, block_shingles: int = BLOCK_SHINGLES
) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of percent / 100 or more.

    Needs columns ``doc_id`` (long) and ``text``; others are ignored. Returns one
    row per input row: ``doc_id``, ``n_shingles`` (distinct shingles) and
    ``component_id``, the smallest doc_id that can be reached over links, the
    row's own included. A text shorter than ``width`` words is one shingle.
    Null, empty and blank texts have none and are linked with nothing. Repeated
    rows and ids are kept; a row without an id takes part like any other, and is
    given a null component_id only if no linked row has an id.
    """
    return _grouped_rows(documents, width, percent, block_shingles).select("doc_id", "n_shingles", "component_id")


def _grouped_rows(documents: DataFrame, width: int, percent: int, block_shingles: int = BLOCK_SHINGLES) -> DataFrame:
    """The rows of ``similar_documents`` with their key (``row``) and ``group``, which is that of the texts, not of the ids."""
    work = WorkFolder(documents.sparkSession, "similar-documents")
    rows = documents.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        _row_key("doc_id", "text").alias("row"),
        F.col("text").cast("string").alias("text"),
    )
    signed = work.save(_signed(rows, width, percent))
    classes = signed.where("class is not null").groupBy("class").agg(
        F.first("n_shingles").alias("n_shingles"),
        F.first("band").alias("band"),
        F.min("doc_id").alias("least_id"),
        F.min("row").alias("row"),
    )

    members = work.save(_candidate_groups(signed, classes, work))
    cuts = members.groupBy("component").agg(F.ceil(F.sum("n_shingles") / block_shingles).alias("n_blocks"))
    _, texts = split_by_keys(rows.select("row", "text"), "row", members.select("row"))
    dealt = members.join(cuts, "component").withColumn("block", F.pmod(F.xxhash64("class"), "n_blocks"))
    # Texts are shuffled, not their sets, which take three times the room. Both sides grow with the
    # documents, so they are never broadcast, and repeated rows meet their group once.
    texts = texts.groupBy("row").agg(F.first("text").alias("text"))
    dealt = dealt.hint("merge").join(texts, "row").withColumn("other", F.explode(F.expr("sequence(0L, n_blocks - 1)")))
    sides = F.least("block", "other").alias("left"), F.greatest("block", "other").alias("right")
    links = _links(dealt.select("class", "component", "block", *sides, "text"), width, percent)

    linked = connected_components(links, work).withColumnRenamed("node", "class")
    linked = linked.join(classes.select("class", "least_id"), "class")
    least = linked.groupBy("component").agg(F.min("least_id").alias("linked_id"))
    linked = linked.join(least, "component").select("class", "component", "linked_id")
    ids = classes.join(linked, "class", "left").select(
        "class", F.coalesce("linked_id", "least_id").alias("component_id"), F.coalesce("component", "class").alias("group")
    )
    found = signed.where("class is not null").join(ids, "class").select("doc_id", "row", "n_shingles", "component_id", "group")
    alone = signed.where("class is null")
    return found.unionByName(alone.select("doc_id", "row", "n_shingles", F.col("doc_id").alias("component_id"), F.col("row").alias("group")))


def one_per_group(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Keep one document of each group of similar ones, that with the smallest doc_id.

    All columns of ``documents`` are returned. Repeated rows of one document
    count as similar, too; different texts with the same id are judged each by
    itself. Rows without an id always stay.
    """
    work = WorkFolder(documents.sparkSession, "one-per-group")
    rows = _grouped_rows(documents.select("doc_id", "text"), width, percent).where("doc_id is not null")
    rows = work.save(rows.groupBy("group", "doc_id", "row").agg(F.count("*").alias("copies")))
    own = F.struct("doc_id", "row")
    least = rows.groupBy("group").agg(F.min(own).alias("stays"), F.count("*").alias("n")).where("n > 1").select("group", "stays")
    marks = rows.join(least, "group", "left").select("doc_id", "row", "copies", F.coalesce(own != F.col("stays"), F.lit(False)).alias("away"))
    marks = work.save(marks.where("away OR copies > 1"))
    # As one column, so that no column of the documents clashes with the marks.
    whole = documents.select(F.struct("*").alias("document"), _row_key("doc_id", "text").alias("key"))
    others, maybe = split_by_keys(whole, "key", marks.select("row"))
    same = (F.col("document.doc_id") == F.col("doc_id")) & (F.col("key") == F.col("row"))
    marked = maybe.join(marks.hint("merge"), same, "left").where("away IS NULL OR NOT away")
    repeated = marked.where("copies > 1").dropDuplicates(["doc_id", "row"])
    once = marked.where("copies IS NULL OR copies = 1")
    return others.select("document.*").unionByName(once.select("document.*")).unionByName(repeated.select("document.*"))
