"""Token ids and alignments against the tokenizers' own libraries and step-by-step versions."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
import tiktoken
from tokenizers import Tokenizer

from lapsekit.llm import alignment, byte_bpe
from lapsekit.llm.alignment import align_tokens, overlaps, split_point
from lapsekit.llm.byte_bpe import decode_ids, encode_texts
from lapsekit.llm.jobs import byte_ranks

SCHEMA = "doc_id long, text string, ids string, decoded string, word string"  # with names that the operators use themselves


def _odd_texts(seed=3):
    """Made-up texts with odd white space, scripts, signs and very long words."""
    rng = random.Random(seed)
    signs = ["a", "e", "th", "É", "ß", "ñ", "é", "日本", "語", "😀", "‍", " ", "  ", "\n", "\t", "\x1c", " ", "　",
             "'s", "'", ".", "...", "7", "٣", "<|endoftext|>", "\x00", "İ", "▁", "<0x41>"]
    mixed = ["".join(rng.choices(signs, k=rng.randint(1, 80))) for _ in range(150)]
    letters = "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=5000))
    return [*mixed, None, "", " ", "x", "x" * 30_000, "ab" * 2000 + "a", letters, "the cat sat. " * 5000, mixed[0], mixed[0]]


def _frame(spark, texts):
    return spark.createDataFrame([(k, t, "i", "d", "w") for k, t in enumerate(texts)], SCHEMA).repartition(4)


@pytest.mark.parametrize("at_once", [1_000_000, 1000])
def test_byte_level_ids_equal_the_library_and_decode_to_the_text(spark, monkeypatch, at_once):
    texts = _odd_texts()
    vocabulary = byte_bpe._Vocabulary(byte_ranks())
    library = tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN.pattern, mergeable_ranks=vocabulary.ranks, special_tokens={})
    for limit in ("CHARACTERS", "TOKENS", "ROWS", "REMEMBERED"):
        monkeypatch.setattr(byte_bpe, limit, at_once)
    expected = [library.encode_ordinary(t or "") for t in texts]
    found = [vocabulary.encode([t or ""])[0] for t in texts]
    assert [np.frombuffer(ids, "<u4").tolist() for ids in found] == expected
    assert [text.decode() for text in vocabulary.decode(found)] == [t or "" for t in texts]
    rows = decode_ids(encode_texts(_frame(spark, texts), byte_ranks()), byte_ranks()).collect()
    assert {r.doc_id: np.frombuffer(r.ids, "<u4").tolist() for r in rows} == dict(enumerate(expected))
    assert {r.doc_id: bytes(r.decoded).decode() for r in rows} == {k: t or "" for k, t in enumerate(texts)}


def test_no_texts_have_no_ids(spark):
    nothing = decode_ids(encode_texts(_frame(spark, ["a"]).limit(0), byte_ranks()), byte_ranks())
    assert nothing.columns == ["doc_id", "ids", "decoded"] and nothing.count() == 0
    repeated = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "a b")], "doc_id long, text string")
    assert encode_texts(repeated, byte_ranks()).count() == 3


A, B = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))


def _plain_alignment(texts):
    """Links and groups of each text, found token by token."""
    a, b = Tokenizer.from_file(A), sentencepiece.SentencePieceProcessor(model_file=B)
    a.encode_special_tokens = True
    letters = {letter: byte for byte, letter in alignment._LETTERS.items()}

    def spans(tokens):
        end, found = 0, []
        for token, raw in tokens:
            found.append((token, end, end := end + len(raw)))
        return found, b"".join(raw for _, raw in tokens)

    result = []
    for text in texts:
        encoded = a.encode(" " + (text or ""), add_special_tokens=False)
        own_a, raw_a = spans([(k, bytes(letters[c] for c in t)) for k, t in zip(encoded.ids, encoded.tokens)])
        ids = b.encode(text or "")
        own_b, raw_b = spans([(k, bytes([int(b.id_to_piece(k)[3:5], 16)]) if b.is_byte(k) else b.id_to_piece(k).replace("▁", " ").encode()) for k in ids])
        if not text or not raw_a == raw_b == (" " + text).encode():
            result.append((0, 0, [], []))
            continue
        links = [(x, y) for x, start, end in own_a for y, low, high in own_b if start < high and low < end]
        groups, start = [], 0
        for end in sorted({e for *_, e in own_a} & {e for *_, e in own_b}):
            groups.append(tuple(",".join(str(k) for k, s, e in own if start < e <= end) for own in (own_a, own_b)))
            start = end
        result.append((len(own_a), len(own_b), links, groups))
    return result


@pytest.mark.parametrize("frequent", [alignment.FREQUENT, 5])
def test_alignment_equals_a_comparison_of_all_tokens(spark, frequent):
    texts = [t for t in _odd_texts() if len(t or "") < 3000]
    texts += [" ".join(t.split()) for t in texts + _odd_texts(8) if t and len(t) < 3000] + ["the cat sat on it. " * 60, "<|endoftext|> <s> a"]
    plain = _plain_alignment(texts)
    counts = Counter(link for *_, links, _ in plain for link in links)
    most = {}
    for (_, b), n in counts.items():
        most[b] = max(n, most.get(b, 0))
    rows = align_tokens(_frame(spark, texts), A, B, frequent).collect()
    assert len(rows) == len(texts)
    for row in rows:
        n_a, n_b, links, groups = plain[row.doc_id]
        text = ";".join("|".join(group) for group in groups).encode()
        assert tuple(row)[1:] == (n_a, n_b, len(groups), len(links), sum(counts[x] == most[x[1]] for x in links), sum(counts[x] for x in links),
                                  hashlib.sha256(text).hexdigest() if text else "")
    assert sum(bool(n) for n, *_ in plain) > 100
    assert align_tokens(_frame(spark, texts).limit(0), A, B).count() == 0


def test_pieces_of_the_merge_path_give_the_same_overlaps():
    rng = np.random.default_rng(4)
    for _ in range(100):
        a, b = (np.union1d(rng.integers(1, 200, rng.integers(1, 150)), [200]) for _ in range(2))
        whole = [np.concatenate(x) for x in zip(*overlaps(a, b))]
        for piece in (1, 2, 7, 64):
            parts = list(overlaps(a, b, piece))
            assert all((np.concatenate(x) == y).all() for x, y in zip(zip(*parts), whole))
            assert max(len(ends) for ends, *_ in parts) <= piece + 1
        for diagonal in range(len(a) + len(b) + 1):
            i, j = split_point(a, b, diagonal)
            assert diagonal <= i + j <= diagonal + 1 and set(a[:i]) | set(b[:j]) == {x for x in (*a, *b) if x <= max([0, *a[:i], *b[:j]])}
