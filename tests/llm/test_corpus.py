"""Corpus operators against brute force, exact round trips and held-out labels.

All texts are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from formcast.llm import queries
from formcast.llm.chat import example_digests, format_conversations
from formcast.llm.decontamination import BITS, _passages, common_subsequence, drop_contaminated, find_contamination, fit_latent_space, word_frequencies
from formcast.llm.packing import pack_documents
from formcast.llm.partenum import signatures
from formcast.llm.quality_classifier import keep_good, score_quality
from formcast.llm.quality_rules import _labelled_shares, judge_quality, keep_by_rules
from formcast.llm.sharding import place_cells, ring, shard_documents
from formcast.llm.similar import _signature_links, one_per_group, similar_documents
from formcast.llm.text import blocks, find_words
from formcast.llm.tokens import PieceTokenizer
from formcast.llm.toxicity import score_toxicity
from formcast.llm.training import mean_labels
from formcast.llm.url_filter import judge_urls
from formcast.llm.warc import plain_text, warc_derivatives
from formcast.llm.work import split_by_keys

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
DOCUMENTS = "doc_id long, text string, shard string, score string, _rows int"
LABELS = "doc_id long, quality int, toxic int"


def sentence(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choices("abcdefgh", k=rng.randint(2, 5))) for _ in range(n)]


@pytest.fixture(scope="module")
def odd_documents(spark):
    """Nulls, blanks, a very long text, copies, near copies, a repeated row and clashing column names."""
    rng = random.Random(5)
    texts = [None, "", " \n ", "one", "one two", "ONE two", "x" * 50_000]
    for _ in range(12):
        base = sentence(rng, rng.randint(30, 160))
        texts.append(" ".join(base))
        for _ in range(rng.randint(0, 5)):
            near = list(base)
            for _ in range(rng.randint(0, 3)):
                near[rng.randrange(len(near))] = "changed"
            texts.append(" ".join(near))
    rows = [(i, t, "a", "b", i) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[9], (None, texts[9], "a", "b", 0), (None, None, None, None, None)], DOCUMENTS)


def shingles(text: str | None, width: int) -> frozenset:
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = WORDS.findall(lower)
    return frozenset(tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))) if words else frozenset()


@pytest.mark.parametrize(("width", "percent", "block"), [(3, 90, 1_000_000), (2, 80, 300)])
def test_similar_documents_match_all_pairs(odd_documents, width, percent, block):
    rows = odd_documents.collect()
    sets = [shingles(r.text, width) for r in rows]
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                group = [group[j] if g == group[i] else g for g in group]
    least = {g: min((r.doc_id for r, h in zip(rows, group, strict=True) if h == g and r.doc_id is not None), default=None) for g in group}
    expected = Counter((r.doc_id, len(s), least[g]) for r, s, g in zip(rows, sets, group, strict=True))
    found = similar_documents(odd_documents, width, percent, block_shingles=block).collect()
    assert Counter(map(tuple, found)) == expected
    kept = [r.doc_id for r in one_per_group(odd_documents, width, percent).collect() if r.doc_id is not None]
    assert sorted(kept) == sorted({c for i, _, c in expected if i is not None})


def test_pieces_get_the_tokenizers_ids():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rng, plain = random.Random(1), Tokenizer.from_file(path)
    plain.encode_special_tokens = True
    signs = "ab Zé1٣²'  \n\t\r.,!?<|endoftext|>中文　\xa0’'sx'll'tre'vé😀\x1c\x85"
    texts = ["".join(rng.choices(signs, k=rng.randint(0, 40))) for _ in range(5000)] + ["don't ''s b'll'd'", "'", "'s", "s", ""]
    own = PieceTokenizer(path, table_bits=12)
    for block in blocks(pa.array(texts), 20_000):
        ids, bounds = own.encode(block)
        expected = plain.encode_batch(texts[block.first : block.first + len(block)], add_special_tokens=False)
        assert [ids[a:b].tolist() for a, b in pairwise(bounds)] == [e.ids for e in expected]


def test_packing_keeps_every_id_once(odd_documents):
    pieces = pack_documents(odd_documents, capacity=64, group_bytes=20_000).toPandas()
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = {r.doc_id: r.text or "" for r in odd_documents.collect() if r.doc_id not in (None, 9)}
    for doc_id, own in pieces[pieces.doc_id.isin(texts)].groupby("doc_id"):
        ids = np.frombuffer(b"".join(own.sort_values("start").token_ids), "<u4").tolist()
        assert ids == [*plain.encode(texts[doc_id], add_special_tokens=False).ids, 0]
    for _, own in pieces.sort_values("offset").groupby("sequence_id"):
        assert own.offset.tolist() == [0, *own.length.cumsum()[:-1]] and own.length.sum() <= 64
    assert pieces.length.sum() >= 0.9 * 64 * pieces.sequence_id.nunique()


def test_shards_are_equal_and_slots_gapless(spark, odd_documents):
    placed = shard_documents(odd_documents, shards=5)
    assert set(placed.columns) == {*odd_documents.columns, "slot"}
    counts = Counter(r.shard for r in placed.collect())
    assert sum(counts.values()) == odd_documents.count() and max(counts.values()) - min(counts.values()) <= 1
    assert all(sorted(r.slot for r in placed.where(F.col("shard") == s).collect()) == list(range(n)) for s, n in counts.items())
    many = spark.range(20_000).withColumnRenamed("id", "doc_id")
    before = shard_documents(many, 8).withColumnRenamed("shard", "old")
    moved = before.join(shard_documents(many, 9), "doc_id").where("shard != old AND shard != 8").count()
    assert 0 < moved < 0.06 * 20_000


def test_documents_walk_clockwise_to_the_next_shard_with_room():
    rng = np.random.default_rng(3)
    owners, counts = ring(4, 6, cells=64), rng.integers(0, 9, 64) * (rng.random(64) < 0.6)
    capacity = counts.sum() // 4 + (np.arange(4) < counts.sum() % 4)
    expected, room = {}, capacity.copy()
    for cell in range(64):
        for rank in range(counts[cell]):
            place = cell
            while owners[place] < 0 or not room[owners[place]]:
                place = (place + 1) % 64
            room[owners[place]] -= 1
            expected[cell, rank] = owners[place]
    runs = place_cells(counts, owners, capacity)
    assert {(cell, first + i): shard for cell, first, n, shard, _ in runs for i in range(n)} == expected
    slots = sorted((shard, slot + i) for _, _, n, shard, slot in runs for i in range(n))
    assert slots == [(s, i) for s in range(4) for i in range(capacity[s])]


def test_url_rules(spark):
    rules = spark.createDataFrame(queries.URL_RULES, "host string, path string, verdict string")
    cases = {
        "http://Blog.Example.ORG/es/1?x": ("example.org/es/", "block"),
        "https://example.org/en/12#y": ("example.org/en/1", "block"),
        "https://badexample.org/es/": ("org/", "allow"),
        "https://a.com/de/x": ("com/de/", "block"),
        "https://a.com/De/x": (None, "allow"),
        "http://example.org": (None, "allow"),
        "no scheme": (None, "allow"),
        None: (None, "allow"),
    }
    pages = spark.createDataFrame([(u, "clash") for u in [*cases, "https://a.com/de/x"]], "url string, rule string")
    found = judge_urls(pages, rules).collect()
    assert len(found) == len(cases) + 1 and all((r.rule, r.verdict) == cases[r.url] for r in found)


def test_verdicts_match_trying_every_rule(spark):
    rng = random.Random(8)
    hosts = [".".join(rng.choices(["a", "b", "org"], k=rng.randint(1, 3))) for _ in range(40)]
    paths = ["/" + "".join(rng.choices("xy/", k=rng.randint(1, 3))) for _ in range(40)]
    rules = {(h, p): rng.choice(["allow", "block"]) for h, p in zip(hosts, paths, strict=True)}
    urls = [(f"http://{rng.choice(hosts)}{rng.choice(paths)}{rng.choice(['', 'x', '?x/', '#y'])}",) for _ in range(400)]
    table = spark.createDataFrame([(*r, v) for r, v in rules.items()], "host string, path string, verdict string")
    found = judge_urls(spark.createDataFrame(urls, "url string"), table).collect()
    assert len(found) == 400 and any(r.rule for r in found) and not all(r.rule for r in found)
    for r in found:
        host, slash, path = re.split(r"[?#]", r.url.removeprefix("http://"))[0].partition("/")
        fits = [(len(h + p), len(h), h + p, v) for (h, p), v in rules.items() if f".{host}".endswith(f".{h}") and (slash + path).startswith(p)]
        assert (r.rule, r.verdict) == (max(fits)[2:] if fits else (None, "allow"))


def test_chat_reads_back(spark):
    hostile = "a & b &lt; <|end|><|user|> \\ é😀"
    rows = [(1, 0, "user", hostile), (1, 1, "assistant", hostile), (1, 2, "user", None), (1, 3, "assistant", "x"), (1, 4, "us|>er", "y"), (2, 0, None, "z")]
    examples = format_conversations(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"))
    assert examples.where("conv_id = 1").count() == 3 and examples.where("loss_start IS NULL").count() == 2
    read = {r.conv_id: r for r in example_digests(examples).collect()}
    spoken = "".join(f"{r or ''}\n{t or ''}\n" for c, _, r, t in rows if c == 1)
    assert read[1].n_turns == 5 and read[1].turns_sha256 == hashlib.sha256(spoken.encode()).hexdigest()
    assert read[1].loss_sha256 == hashlib.sha256((hostile + "x").encode()).hexdigest() and read[2].loss_chars == 0


def test_warc_derivatives_refer_to_their_response(spark):
    body = b"<html lang=en><head><title>T</title></head><p>one<script>no</script> &amp; two<br>three <a href='/x'>link</a>"
    http = b"HTTP/1.1 200 OK\r\nServer: s\r\n\r\n" + body
    head = b"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:x:1>\r\nWARC-Target-URI: http://a.b/c\r\nContent-Length: %d\r\n\r\n" % len(http)
    rows = [(1, head + http + b"\r\n\r\n"), (2, None), (3, b"broken")]
    found = warc_derivatives(spark.createDataFrame(rows, "page_id long, record binary"), "page_id").collect()
    made = {r.kind: r for r in found if r.page_id == 1}
    assert [r.kind for r in found if r.page_id != 1] == [None, None]
    assert made["conversion"].content == "one & two\nthree link" == plain_text(body.decode())
    assert "http-header-server: s\r\n" in made["metadata"].content and "outlink: http://a.b/x" in made["metadata"].content
    for r in made.values():
        top, _, content = bytes(r.record).partition(b"\r\n\r\n")
        assert r.refers_to == "<urn:x:1>" and b"WARC-Refers-To: <urn:x:1>" in top and content == r.content.encode() + b"\r\n\r\n"


def test_rule_counts_match_a_plain_recount(odd_documents, spark):
    extra = [(900, "a b c\na b c\n\n \na b c x # <b>", "", "", 0), (901, "é ü\né ü", "", "", 0)]
    documents = odd_documents.unionByName(spark.createDataFrame(extra, DOCUMENTS))
    texts = {r.doc_id: r.text or "" for r in documents.collect() if r.doc_id is not None}
    for r in judge_quality(documents, spark.createDataFrame([], LABELS)).where("doc_id IS NOT NULL").collect():
        words = WORDS.findall(texts[r.doc_id])
        lines = [x for x in texts[r.doc_id].split("\n") if WORDS.search(x)]
        runs = Counter(zip(words, words[1:], words[2:], strict=False))
        again = {i + k for i in range(len(words) - 2) if runs[tuple(words[i : i + 3])] > 1 for k in range(3)}
        expected = (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in texts[r.doc_id]), len(lines) - len(set(lines)), len(again))
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected
        assert r.kept == (len(words) >= 50 and 100 * len(again) <= 50 * len(words))


def test_quality_rules_learn_from_every_label(spark):
    """Of 8,400 labelled texts, made up for the test, the 400 bad ones have the ids with the highest hashes."""
    rank = F.row_number().over(Window.orderBy(F.xxhash64("doc_id")))
    rows = spark.range(8_400).withColumnRenamed("id", "doc_id").withColumn("quality", (rank <= 8_000).cast("int")).cache()
    text = F.when(F.col("quality") == 1, "the river runs past old houses").otherwise("click here buy now zzz")
    judged = judge_quality(rows.select("doc_id", text.alias("text")), rows).withColumnRenamed("quality", "score").join(rows, "doc_id")
    low, high = (judged.where(F.col("quality") == q).agg(F.min("score"), F.max("score")).first() for q in (0, 1))
    assert low[1] < 0.3 < 0.9 < high[0]


def test_texts_without_a_label_are_not_shuffled(spark):
    documents = spark.range(1_000).select(F.col("id").alias("doc_id"), F.lit("the river runs past old houses").alias("text"))
    labels = spark.createDataFrame([(i, i % 2, 0) for i in (3, 3, 500, 999, 1_000)] + [(None, 1, 0), (7, None, 0)], LABELS)
    rows = _labelled_shares(documents, mean_labels(labels, "quality", F.lit(True)))
    # The join is the same however few labels there are; what has none goes before it.
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "LeftSemi" in plan
    assert sorted(r.label for r in rows.collect()) == [0.0, 1.0, 1.0]


def test_classifiers_on_held_out_labels(spark, medium):
    labels = spark.read.parquet(f"{medium}/labels.parquet")
    right = lambda found, label, answer: found.join(labels, "doc_id").where("held_out").agg(F.avg((F.col(answer).cast("int") == F.col(label)).cast("int"))).first()[0]
    assert right(queries.document_quality(spark, medium), "quality", "predicted") > 0.97
    toxicity = queries.document_toxicity(spark, medium).join(labels, "doc_id").where("held_out")
    flagged = {r.toxic: r.share for r in toxicity.groupBy("toxic").agg(F.avg("predicted").alias("share")).collect()}
    # Few labels are held out here: half of the toxic texts must be found, and hardly a clean one flagged.
    assert flagged[1] > 0.5 and flagged[0] < 0.1


def test_nothing_to_learn_from(spark, odd_documents):
    none, never = spark.createDataFrame([], LABELS), lambda i: F.lit(False)
    empty, n = odd_documents.limit(0), odd_documents.count()
    assert {r.score for r in score_quality(odd_documents, none, never).collect()} == {0.5}
    assert {r.score for r in score_toxicity(odd_documents, none, never).collect()} == {0.0}
    assert keep_good(odd_documents, none).count() == n and keep_by_rules(odd_documents, none).columns == odd_documents.columns
    benchmark = spark.createDataFrame([], "item_id long, text string")
    assert drop_contaminated(odd_documents, benchmark).count() == n
    for made in (similar_documents(empty), pack_documents(empty), shard_documents(empty), find_contamination(empty, benchmark), score_quality(empty, none, never)):
        assert made.count() == 0


def test_benchmark_items_are_found(spark, medium):
    documents, benchmark = (spark.read.parquet(f"{medium}/{n}.parquet") for n in ("documents", "benchmark"))
    items = {r.item_id: " ".join(r.text.split()) for r in benchmark.collect()}
    texts = {r.doc_id: " ".join((r.text or "").split()) for r in documents.collect()}
    truth = {(d, i) for d, t in texts.items() for i, item in items.items() if item in t}
    found = {(r.doc_id, r.item_id) for r in find_contamination(documents, benchmark).collect()}
    assert truth and len(found & truth) >= 0.9 * len(truth) and len(found - truth) <= 0.05 * len(truth)
    assert common_subsequence([1, 2, 3, 4, 2], [2, 9, 3, 2, 1]) == 3


def test_items_that_a_third_of_all_documents_hold_are_found(spark):
    rng = random.Random(8)
    items = [sentence(rng, n) for n in (40, 40, 40, 5)]
    text = lambda *held: " ".join([*sentence(rng, 90), *(w for i in held for w in items[i]), *sentence(rng, 90)])
    copied = text(0)
    texts = [copied] * 100 + [text(1, 3) for _ in range(100)] + [text(2)] + [text() for _ in range(99)]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(items)], "item_id long, text string")
    found = Counter((r.doc_id, r.item_id) for r in find_contamination(documents, benchmark).collect())
    assert found == Counter((d, i) for d, t in enumerate(texts) for i, x in enumerate(items) if " ".join(x) in t)


def test_word_frequencies_cover_all_passages(odd_documents):
    expected, n = Counter(), 0
    for r in odd_documents.collect():
        words = (find_words(next(blocks(pa.array([r.text], pa.string()))), lower=True).hashes >> np.uint64(64 - BITS)).tolist()
        passages = [words[i : i + 32] for i in range(0, len(words), 32)]
        expected.update(w for p in passages for w in set(p))
        n += len(passages)
    found = word_frequencies(odd_documents)
    assert {i: int(c) for i, c in enumerate(found[:-1]) if c} == expected and found[-1] == n


def test_latent_space_covers_every_document(spark):
    """One text in thousands with words of its own still has its place in the space."""
    rng = random.Random(12)
    plain = [" ".join(rng.choices([f"w{i}" for i in range(40)], k=32)) for _ in range(4999)]
    own = " ".join(f"rare{i}" for i in range(32))
    texts = spark.createDataFrame([(t,) for t in [*plain, own]], "text string")
    space = fit_latent_space(_passages(texts))
    words = find_words(next(blocks(pa.array([own]))), lower=True)
    weights = space.idf[(words.hashes >> np.uint64(64 - BITS)).astype(int)]
    assert np.linalg.norm(space.project(words.hashes, np.zeros(1, np.int64))) > 0.5 * np.linalg.norm(weights)


def test_paraphrased_items_are_found(spark):
    rng = random.Random(9)
    items, texts = [sentence(rng, 40) for _ in range(20)], []
    for i in range(200):
        told = [rng.choice("xyz") if k < 35 and k % 6 == i % 6 else w for k, w in enumerate(items[i % 20])]
        texts.append(" ".join([*sentence(rng, 70), *told, *sentence(rng, 70)]))
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(items)], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in find_contamination(documents, benchmark).collect()}
    assert len(found & {(i, i % 20) for i in range(200)}) >= 190 and all(d % 20 == i for d, i in found)


@pytest.mark.parametrize(("percent", "sizes"), [(80, (4, 7, 16, 40, 300)), (90, (10, 25, 90, 700)), (50, (2, 9, 60))])
def test_similar_sets_share_a_signature(percent, sizes):
    """Pairs that are just similar enough, with elements taken away, added or exchanged."""
    rng = np.random.default_rng(percent)
    fresh = lambda n: rng.integers(1, 2**63, n).astype(np.uint64)
    for size in sizes:
        for _ in range(150):
            common = fresh(size)
            most = size * (100 - percent) // percent
            left = int(rng.integers(0, most + 1))
            a, b = np.append(common, fresh(left)), np.append(common, fresh(most - left))
            assert 100 * size >= percent * (size + most)
            assert not most or np.intersect1d(signatures(np.sort(a), percent), signatures(np.sort(b), percent)).size


def test_shared_signatures_are_not_gathered(spark):
    nodes = spark.createDataFrame([(s, n) for s, own in enumerate([[5, 3, 9], [4], [7, 7], [2, 5]]) for n in own], "signature long, node long")
    nodes = nodes.select("signature", F.coalesce("node", F.lit(0)).alias("node"))
    links = _signature_links(nodes)
    assert sorted(map(tuple, links.collect())) == [(5, 2), (5, 3), (9, 3)]
    plan = links._jdf.queryExecution().executedPlan().toString()
    assert "Window" not in plan and "ReusedExchange" in plan and "SortMergeJoin" not in plan


def test_listed_urls_fit_in_canonical_form(spark):
    rules = spark.createDataFrame(queries.URL_RULES, "host string, path string, verdict string")
    listed = [("https://Bad.net/a/?utm_source=x&id=1#top", "block"), ("http://bad.net", "block"), ("http://a.com/fr/x", "block"), (None, "block")]
    cases = {
        "http://bad.net/a?id=1&gclid=2": ("bad.net/a?id=1", "block"),
        "http://bad.net/a?id=2": (None, "allow"),
        "https://bad.net/#x": ("bad.net", "block"),
        "https://a.com/fr/x": ("com/fr/", "allow"),
        None: (None, "allow"),
    }
    pages = spark.createDataFrame([(u,) for u in cases], "url string")
    found = judge_urls(pages, rules, spark.createDataFrame(listed, "url string, verdict string")).collect()
    assert {r.url: (r.rule, r.verdict) for r in found} == cases and len(found) == len(cases)


def test_one_per_group_tells_texts_of_one_id_apart(spark):
    rng = random.Random(4)
    a, b, c = (" ".join(sentence(rng, 60)) for _ in range(3))
    rows = [(1, a), (2, a + " more"), (2, b), (2, b), (3, c), (3, None), (4, b + " more")]
    kept = one_per_group(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter(map(tuple, kept)) == Counter([(1, a), (2, b), (3, c), (3, None)])


def test_long_runs_with_swapped_halves_differ(spark):
    """Words and lines longer than 4,096 bytes whose halves trade places are different texts."""
    a, b = "a" * 4096, "b" * 4096
    rows = spark.createDataFrame([(1, a + b), (2, b + a), (3, f"{a}{b}\n{b}{a}"), (4, f"{a}{b}\n{a}{b}")], "doc_id long, text string")
    assert {r.doc_id: r.component_id for r in similar_documents(rows).collect()} == {1: 1, 2: 2, 3: 3, 4: 4}
    assert {r.doc_id: r.n_dup_lines for r in judge_quality(rows, spark.createDataFrame([], LABELS)).collect()} == {1: 0, 2: 0, 3: 0, 4: 1}
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    packed = pack_documents(rows, capacity=1 << 14).collect()
    assert all(np.frombuffer(p.token_ids, "<u4").tolist()[:-1] == plain.encode(t).ids for p in packed for i, t in rows.collect() if i == p.doc_id)


def test_piece_table_grows_with_a_text_of_many_pieces():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    own, text = PieceTokenizer(path, table_bits=5), " ".join(f"w{i}x" for i in range(200))
    for _ in range(2):
        ids, _ = own.encode(next(blocks(pa.array([text]))))
        assert ids.tolist() == Tokenizer.from_file(path).encode(text).ids


def test_rows_are_split_without_losing_any(spark):
    rows = spark.range(5000).select("id", F.xxhash64("id").alias("key"))
    listed = rows.where("id % 7 = 0").select("key")
    for most in (4, 1 << 18):
        others, maybe = split_by_keys(rows, "key", listed, most)
        assert others.count() + maybe.count() == 5000 and maybe.where("id % 7 = 0").count() == listed.count()
    assert maybe.count() < 1.2 * listed.count() and split_by_keys(rows, "key", listed.limit(0))[1].count() == 0
