"""Document operators against brute force and exact round trips, on small made-up rows with odd ones among them."""

import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from lapsekit.llm.components import connected_components
from lapsekit.llm.decontaminate import best_match, find_leaks
from lapsekit.llm.license_rules import scan_licenses
from lapsekit.llm.packing import pack_documents
from lapsekit.llm.similarity_join import CROWD, _ask, _meetings, near_duplicates
from lapsekit.llm.token_counts import count_tokens
from lapsekit.llm.toxicity import score_toxicity, tag, tag_long

WORDS = [a + b for a in ("lo", "mi", "ra", "tu", "ké", "SA") for b in ("n", "rin", "sto", "bel", "x")]
SCHEMA = "doc_id long, text string, score string, spans string, part string"  # with names that the operators use themselves
TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _texts(seed=1, n=60):
    """Random prose, edited copies of some of it, and odd texts."""
    rng = random.Random(seed)
    prose = [" ".join(rng.choices(WORDS, k=rng.randint(3, 120))) for _ in range(n)]
    for text in prose[: n // 2]:
        words = text.split()
        for k in range(rng.randint(0, 4)):
            words[rng.randrange(len(words))] = f"new{k}"
        prose.append(" ".join(words))
    return [*prose, None, "", " \n\t", "one", "One", "a b c", "<|endoftext|> it's İΣ 9.5,", "x" * 50_000, prose[0], prose[0]]


def _frame(spark, texts):
    return spark.createDataFrame([(k, t, "s", "s", "p") for k, t in enumerate(texts)], SCHEMA).repartition(5)


def _shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_equal_all_pairs(spark):
    texts = _texts()
    sets = [_shingles(t) for t in texts]
    least = list(range(len(texts)))
    for a in range(len(sets)):
        for b in range(a):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                old, new = max(least[a], least[b]), min(least[a], least[b])
                least = [new if x == old else x for x in least]
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(_frame(spark, texts)).collect()}
    assert found == {k: (len(s), least[k]) for k, s in enumerate(sets)}
    assert near_duplicates(_frame(spark, texts).limit(0)).count() == 0


def test_unlike_documents_move_few_bytes_between_many_tasks():
    rng = random.Random(3)
    texts = [" ".join(str(rng.random()) for _ in range(300)) for _ in range(500)]
    rows = pa.record_batch([pa.array(texts)], ["text"])
    assert sum(batch.nbytes for batch in _ask(500, 75)(iter([rows]))) < 8 * 296 * len(texts)


def test_a_short_common_passage_makes_no_family(spark):
    """Sets 1 to 3 each share one shingle with the next, 4 and 5 share three, and 10 up are a crowd with one."""
    shared = [(1, 50), (2, 50), (2, 51), (3, 51), *((k, n) for k in (4, 5) for n in (60, 61, 62)), *((k, 70) for k in range(10, 11 + CROWD))]
    prefixes = spark.createDataFrame([(*x, 3) for x in shared], "set_id long, shingle long, common long")
    found = {(r.a, r.b) for r in _meetings(prefixes).where("a <> b").collect()}
    assert found == {(5, 4), *((k, 10) for k in range(11, 11 + CROWD))}


def test_components_of_chains(spark):
    links = [(k, k + 1) for k in range(40)] + [(100, 99), (7, 7), (None, 3)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{k: 0 for k in range(1, 41)}, 100: 99}


def test_token_counts_and_cache(spark, tmp_path):
    texts, tokenizer = _texts(), Tokenizer.from_file(TOKENIZER)
    for _ in range(2):  # the second run finds everything in the cache
        found = {r.doc_id: (r.n_bytes, r.n_tokens) for r in count_tokens(_frame(spark, texts), TOKENIZER, f"{tmp_path}/cache").collect()}
        assert found == {k: (len((t or "").encode()), len(tokenizer.encode(t or "", add_special_tokens=False).ids)) for k, t in enumerate(texts)}
        cache = spark.read.parquet(f"{tmp_path}/cache")
        assert cache.count() == cache.select("content").distinct().count() < len(texts)


def test_packing_is_a_round_trip(spark):
    texts, tokenizer = _texts(), Tokenizer.from_file(TOKENIZER)
    pieces = pack_documents(_frame(spark, texts), TOKENIZER).collect()
    ids = [[*tokenizer.encode(t or "", add_special_tokens=False).ids, 2] for t in texts]
    ends = {k: 0 for k in range(len(texts))}
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        assert p.start == ends[p.doc_id] and p.doc_tokens == len(ids[p.doc_id])
        ends[p.doc_id] += p.length
        assert p.ids_crc32 == zlib.crc32(np.array(ids[p.doc_id][p.start : ends[p.doc_id]], "<u4").tobytes())
    assert ends == {k: len(x) for k, x in enumerate(ids)}
    filled = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == filled.get(p.sequence_id, 0)
        filled[p.sequence_id] = p.offset + p.length
        assert filled[p.sequence_id] <= p.capacity <= 4096


def _edits(a, text):
    row = [0] * (len(text) + 1)
    for i, c in enumerate(a, 1):
        last, row = row, [i]
        for j, d in enumerate(text, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (c != d)))
    return min(row)


def test_edit_distance_equals_table():
    rng = random.Random(3)
    for _ in range(200):
        item, text = ("".join(rng.choices("abc", k=rng.randint(1, n))) for n in (20, 60))
        assert best_match(item, text)[0] == _edits(item, text)


def test_leaks_with_edits(spark):
    item = "Which river flows past the old mill and then joins the lake near the northern town wall"  # made up for the test
    near = "which river  flowed past the old mill and\nthen joins a lake near the northern town wall"
    texts = [f"before {near} after", "nothing of the kind", None, "", item, item[:40], item.upper()]
    bench = spark.createDataFrame([(1, item), (1, item), (2, None), (3, "too short")], "item_id long, text string")
    found = {r.doc_id: r for r in find_leaks(_frame(spark, texts), bench).collect()}
    assert set(found) == {0, 4, 6} and found[4].edits == found[6].edits == 0 < found[0].edits
    assert texts[0][found[0].begin : found[0].end] == near
    assert find_leaks(_frame(spark, texts), bench.limit(0)).count() == 0
    assert find_leaks(_frame(spark, texts).limit(0), bench).count() == 0


def test_short_items_are_found_as_whole_words(spark):
    # items and texts made up for the test
    items = [(1, "Who built it?"), (2, "水は何度で沸騰しますか"), (3, "red sea"), (4, " "), (5, "a town of twenty-four ch")]
    texts = ["So: who  built IT? Nobody", "問題：水は何度で沸騰しますか。", "a tired sea", "red seas", "bored sea, (Red Sea)", "who build it?", "a town of twenty-five ch"]
    found = {(r.doc_id, r.item_id, r.edits) for r in find_leaks(_frame(spark, texts), spark.createDataFrame(items, "item_id long, text string")).collect()}
    assert found == {(0, 1, 0), (1, 2, 0), (4, 3, 0)}


def test_licence_sentences_need_their_order(spark):
    first, last = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files", "the software is provided 'as is' without warranty of any kind"
    texts = [f"x {first} (so) y.\n{last}!", f"{last} {first}", "Released under the  MIT license. Licensed under CC BY-NC 4.0.", None, "", "permit"]
    found = {r.doc_id: r.licenses for r in scan_licenses(_frame(spark, texts)).collect()}
    assert found == {0: ["MIT"], 1: [], 2: ["CC-BY-NC-4.0", "MIT"], 3: [], 4: [], 5: []}


def test_marginals_equal_enumeration():
    rng = np.random.default_rng(0)
    weights, steps, lengths = rng.normal(0, 2, 9), rng.normal(0, 1, (2, 2)), np.array([4, 0, 5])
    found, at = tag(weights, lengths, steps)[0], 0
    for n in lengths:
        paths = np.array(np.meshgrid(*[[0, 1]] * n)).reshape(n, -1).T if n else np.zeros((1, 0), int)
        chance = np.exp([(p * weights[at : at + n]).sum() + steps[p[:-1], p[1:]].sum() for p in paths])
        assert np.allclose(found[at : at + n], (paths * chance[:, None]).sum(0) / chance.sum())
        at += n
    long = rng.normal(0, 2, 5_000)
    assert np.allclose(tag_long(long, np.array([5_000]), steps), tag(long, np.array([5_000]), steps)[0], atol=1e-8)


def test_toxicity_on_held_out_documents(spark):
    rng = random.Random(5)
    toxic = [k % 3 == 0 for k in range(600)]
    # "grumbo" and words that begin with "zarv" stand in for insults; they are made up for the test
    texts = [" ".join(rng.choices(WORDS, k=40) + (["Grumbo!", f"zarv{rng.choice(WORDS)}"] if t else [])) for t in toxic]
    texts += [None, "", "grumbo " * 20_000]
    labels = spark.createDataFrame([(k, int(t)) for k, t in enumerate(toxic)] + [(7, None), (None, 1)], "doc_id long, toxic int")
    found = {r.doc_id: r for r in score_toxicity(_frame(spark, texts), labels).collect()}
    own = [k for k in range(600) if found[k].held_out]
    assert own == [k for k in range(600) if zlib.crc32(str(k).encode()) % 5 == 0]
    assert np.mean([found[k].predicted == toxic[k] for k in own]) >= 0.95
    assert found[600].predicted == found[601].predicted == 0 and found[602].predicted == 1
    span = found[0].spans[0]
    assert texts[0][span.begin : span.end] == "Grumbo!"


@pytest.mark.parametrize("job", [lambda d: scan_licenses(d), lambda d: pack_documents(d, TOKENIZER)])
def test_empty_tables(spark, job):
    assert job(_frame(spark, ["x"]).limit(0)).count() == 0
