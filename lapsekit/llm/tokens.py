"""Token ids of whole texts, as the tokenizer's own library gives them."""

from __future__ import annotations

import functools
import json
import struct
import unicodedata
from collections.abc import Callable
from pathlib import Path

import numpy as np

REMEMBERED = 1_000_000  # words whose ids a Python process keeps
LONGEST = 64  # characters of a word worth keeping


def _byte_letters() -> dict[int, str]:
    """The letter that stands for each byte in byte-level vocabularies: itself if it can be seen."""
    seen = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in seen]
    return {b: chr(b) for b in seen} | {b: chr(256 + k) for k, b in enumerate(hidden)}


_LETTERS = _byte_letters()


class _WordIds(dict):
    """Ids of words as little-endian 32-bit values, encoded when first met.

    Words of letters, with or without full stops and commas behind them, go straight to
    the tokenizer's merges; its rules would leave them whole and in lower case.
    """

    def __init__(self, tokenizer):
        super().__init__()
        self.tokenizer = tokenizer
        self.merge = tokenizer.model.tokenize

    def __missing__(self, word: str) -> bytes:
        core = word.rstrip(".,")
        if core.isalpha() and "\u0130" not in core and "\u03a3" not in core and unicodedata.is_normalized("NFC", core):
            if len(core) < len(word):
                return self[core] + self[word[len(core):]]
            word_ = core.lower()
            ids = [t.id for t in self.merge(word_ if word_.isascii() else word_.encode().decode("latin-1").translate(_LETTERS))]
        else:
            ids = self.tokenizer.encode(word, add_special_tokens=False).ids
        packed = struct.pack(f"<{len(ids)}I", *ids)
        if len(word) <= LONGEST:
            if len(self) >= REMEMBERED:
                self.clear()
            self[word] = packed
        return packed


def drops_space(path: str) -> bool:
    """Whether a text's ids are those of its words: white space only separates them.

    That holds for rules that fold white space, lower the case and split off runs of letters.
    """
    if not path.endswith(".json"):
        return False
    rules = json.loads(Path(path).read_text())
    steps = [(x["type"], x.get("pattern", {}).get("Regex")) for x in (rules.get("normalizer") or {}).get("normalizers", [])]
    splits = (rules.get("pre_tokenizer") or {}).get("pretokenizers", [])
    return (steps == [("NFC", None), ("Replace", "\\s+"), ("Lowercase", None)] and [x["type"] for x in splits] == ["Split", "ByteLevel"]
            and splits[0]["behavior"] == "Removed" and splits[0]["invert"]
            and splits[0]["pattern"]["Regex"].endswith("|[\\p{L}]+|[\\p{N}]|[^\\s\\p{L}\\p{N}]+")
            and not splits[1]["add_prefix_space"] and not splits[1]["use_regex"]
            and not any(x["lstrip"] or x["rstrip"] or x["single_word"] or x["normalized"] for x in rules["added_tokens"]))


@functools.cache
def encoder(path: str) -> Callable[[str], bytes]:
    """A function from text to its ids as little-endian 32-bit values.

    ``path`` names a ``.json`` file of tokenizers or a ``.model`` file of sentencepiece.
    No begin, end or other special ids are added and nothing is cut or padded.
    """
    if path.endswith(".model"):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        return lambda text: np.array(model.encode(text, num_threads=1), "<u4").tobytes()
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    if not drops_space(path):
        return lambda text: np.array(tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
    ids = _WordIds(tokenizer).__getitem__
    empty = ids("")
    assert not empty
    return lambda text: b"".join(map(ids, text.replace("\n", " ").split(" ")))
