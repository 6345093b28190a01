"""Find toxic spans with a linear-chain conditional random field and score whole documents.

Labels exist for documents only.  Word forms (words and their beginnings) that toxic
documents hold and clean ones don't label the tokens of a bounded sample.  The field
learns weights of word forms and of the step from one token's tag to the next.  Forward
and backward passes over the whole text give each token's probability of being toxic; the
strongest and their number give the document's score.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsekit.llm.shingles import mix, shingle_sets

SAMPLE = 1_200  # labelled documents of each class that the field is fitted on, at most about
SAMPLE_CHARS = 20_000  # longer documents aren't part of the sample
FORMS = (3, 4, 5, 6)  # lengths of word beginnings
ROUNDS = 20
REMEMBERED = 1_000_000  # words whose weight a Python process keeps
TOKENS = 1_000_000  # tokens tagged at once
SEGMENT = 1_024  # tokens of one document that are tagged in one go
EDGES = ".,;:!?\"'()[]{}<>*_-"


def _forms(word: str) -> list[str]:
    word = word.strip(EDGES)
    return ["=" + word, *(word[:n] for n in FORMS if len(word) >= n)]


def _by_time(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of all tokens when the first of each document come first, then the second, and so on."""
    order = np.argsort(-lengths, kind="stable")
    rank = np.empty_like(order)
    rank[order] = np.arange(len(order))
    alive = len(lengths) - np.searchsorted(np.sort(lengths), np.arange(lengths.max(initial=0)), "right")
    first = np.cumsum(alive) - alive
    at = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    return first[at] + np.repeat(rank, lengths), alive


def tag(weights: np.ndarray, lengths: np.ndarray, steps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each token's probability of being toxic, and the expected uses of each step.

    ``weights`` are the tokens' log odds, document by document; ``steps`` holds the log
    weights of going from tag to tag.  With two tags, each pass carries only the odds of
    the two, for all documents at once.
    """
    if not len(weights):
        return np.zeros(0), np.zeros((2, 2))
    place, alive = _by_time(lengths)
    odds = np.empty(len(weights))
    odds[place] = np.exp(np.clip(weights, -30, 30))
    (a, b), (c, d) = np.exp(steps)
    ends = np.cumsum(alive)
    ahead, behind = odds.copy(), np.ones(len(odds))
    for t in range(1, len(alive)):
        n, now, before = alive[t], ends[t - 1], ends[t - 1] - alive[t - 1]
        last = ahead[before : before + n]
        ahead[now : now + n] *= (b + d * last) / (a + c * last)
    np.clip(ahead, 1e-30, 1e30, out=ahead)
    for t in range(len(alive) - 2, -1, -1):
        n, now, after = alive[t + 1], ends[t] - alive[t], ends[t]
        following = odds[after : after + n] * behind[after : after + n]
        behind[now : now + n] = (c + d * following) / (a + b * following)
    both = ahead * behind
    uses = np.zeros((2, 2))
    if len(alive) > 1:
        left = np.concatenate([np.arange(e - n, e - n + m) for e, n, m in zip(ends[:-1], alive[:-1], alive[1:])])
        x, y = ahead[left], (odds * behind)[alive[0] :]
        total = a + b * y + c * x + d * x * y
        uses = np.array([[(a / total).sum(), (b * y / total).sum()], [(c * x / total).sum(), (d * x * y / total).sum()]])
    return (both / (1 + both))[place], uses


def tag_long(weights: np.ndarray, lengths: np.ndarray, steps: np.ndarray) -> np.ndarray:
    """Like ``tag``, but long documents are cut into segments that are tagged side by side.

    What a tag says about another fades by a fixed factor with each step between them, so
    segments overlap until less than 1e-9 is left of it.
    """
    fades = np.tanh(abs(steps[0, 0] + steps[1, 1] - steps[0, 1] - steps[1, 0]) / 4)
    margin = int(np.ceil(np.log(1e-9) / np.log(min(max(fades, 1e-9), 1 - 1e-9))))
    if lengths.max(initial=0) <= SEGMENT + 2 * margin:
        return tag(weights, lengths, steps)[0]
    cuts = []
    for first, n in zip((np.cumsum(lengths) - lengths).tolist(), lengths.tolist()):
        for a in range(0, n, SEGMENT):
            b = min(a + SEGMENT, n)
            cuts.append((first + max(0, a - margin), first + min(n, b + margin), first + a, first + b))
    marginals, _ = tag(np.concatenate([weights[a:b] for a, b, _, _ in cuts]), np.array([b - a for a, b, _, _ in cuts]), steps)
    out, at = np.empty(len(weights)), 0
    for low, high, a, b in cuts:
        out[a:b] = marginals[at + a - low : at + b - low]
        at += high - low
    return out


def _summary(marginals: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Per document: log odds of its strongest token, and the log of how many it has."""
    out = np.zeros((len(lengths), 2))
    out[:, 0] = -12
    if full := np.flatnonzero(lengths).tolist():
        starts = (np.cumsum(lengths) - lengths)[full]
        top = np.clip(np.maximum.reduceat(marginals, starts), 6e-6, 1 - 6e-6)
        out[full, 0] = np.log(top / (1 - top))
        out[full, 1] = np.log1p(np.add.reduceat(np.where(marginals >= 0.5, marginals, 0), starts))
    return out


@dataclass
class ToxicityModel:
    forms: dict[str, float]
    bias: float
    steps: np.ndarray
    scale: np.ndarray  # intercept and weights of a document's summary

    def weight(self, word: str) -> float:
        return self.bias + sum(self.forms.get(x, 0.0) for x in _forms(word))

    def score(self, summary: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.scale[0] + summary @ self.scale[1:])))


class _Weights(dict):
    def __init__(self, model: ToxicityModel):
        super().__init__()
        self.model = model

    def __missing__(self, word: str) -> float:
        weight = self.model.weight(word)
        if len(self) >= REMEMBERED:
            self.clear()
        self[word] = weight
        return weight


def _fit_scale(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Logistic regression with a small penalty, by Newton's method; classes weigh the same."""
    x = np.column_stack([np.ones(len(x)), x])
    share = np.where(y == 1, 0.5 / max(y.sum(), 1), 0.5 / max((1 - y).sum(), 1)) * len(y)
    w, penalty = np.zeros(x.shape[1]), np.diag([1e-3, *[0.1] * (x.shape[1] - 1)])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (share * p * (1 - p))[:, None]).T @ x + penalty, x.T @ (share * (y - p)) - penalty @ w)
        w += np.clip(step, -2, 2)
    return w


def _marks(toxic: int, clean: int, share: float, forms: int) -> bool:
    """Whether a form is far likelier in toxic documents, and too often so for any of all forms to be it by chance."""
    if toxic * (1 - share) <= 20 * (clean + 0.05) * share:
        return False
    part = toxic / (toxic + clean)
    surprise = toxic * np.log(part / share) + (clean * np.log((1 - part) / (1 - share)) if clean else 0)
    return surprise > np.log(forms)


def _without_copies(texts: list[str]) -> list[int]:
    """Positions of the texts that share none of four least shingle hashes with an earlier one.

    Copies would make the words of one document look typical of its class.
    """
    seen: set[tuple[int, int]] = set()
    own = []
    for k, shingles in enumerate(shingle_sets(pa.array(texts, pa.string()))):
        least = {(seed, int(mix(shingles ^ np.uint64(seed)).min())) for seed in range(1, 5)} if len(shingles) else set()
        if seen.isdisjoint(least):
            own.append(k)
        seen |= least
    return own


def fit(texts: list[str], toxic: list[int]) -> ToxicityModel:
    """Fit on documents with labels 0 and 1.  Without both classes nothing is found toxic."""
    own = _without_copies(texts)
    docs, y = [texts[k].lower().split() for k in own], np.array([toxic[k] for k in own], int)
    n = np.array([max(1, (y == k).sum()) for k in (0, 1)])
    if not (y == 1).any() or not (y == 0).any():
        return ToxicityModel({}, -12.0, np.zeros((2, 2)), np.array([-5.0, 0.0, 0.0]))
    held, together = [Counter(), Counter()], Counter()
    for words, label in zip(docs, y):
        words = set(words)
        together.update(words if label else ())
        held[label].update(form for word in words for form in _forms(word))
    share = held[1].total() / (held[0].total() + held[1].total())
    marks = {form for form, k in held[1].items() if _marks(k, held[0][form], share, len(held[1]))}
    kinds: dict[str, list[int]] = {}  # how often each word with a marking form occurs
    for word, k in together.items():
        for form in marks.intersection(_forms(word)):
            kinds.setdefault(form, []).append(k)
    # a beginning that mostly comes from one word says nothing about others
    marks = {form for form, k in kinds.items() if form[0] == "=" or max(k) <= sum(k) / 2}
    vocabulary: dict[str, int] = {}
    codes = np.array([vocabulary.setdefault(w, len(vocabulary)) for words in docs for w in words], int)
    lengths = np.array([len(words) for words in docs])
    marked = np.array([not marks.isdisjoint(_forms(w)) for w in vocabulary], bool)
    tags = marked[codes] & np.repeat(y == 1, lengths)
    names: dict[str, int] = {}
    pairs = [(k, names.setdefault(f, len(names))) for k, w in enumerate(vocabulary) if marked[k] for f in _forms(w) if f in marks]
    word, form = np.array(pairs, int).reshape(-1, 2).T
    first = np.cumsum(lengths) - lengths
    inner = np.ones(len(codes), bool)
    inner[first[lengths > 0]] = False
    after = np.flatnonzero(inner)
    seen = np.zeros((2, 2))
    np.add.at(seen, (tags[after - 1].astype(int), tags[after].astype(int)), 1)
    wanted = np.bincount(codes, tags, len(vocabulary))
    weights, bias, steps = np.zeros(len(names)), -4.0, np.zeros((2, 2))
    grown = [np.full(len(names), 1e-6), 1e-6, np.full((2, 2), 1e-6)]
    for _ in range(ROUNDS):
        emissions = bias + np.bincount(word, weights[form], len(vocabulary))
        marginals, uses = tag(emissions[codes], lengths, steps)
        miss = wanted - np.bincount(codes, marginals, len(vocabulary))
        for k, (slope, rate) in enumerate(((np.bincount(form, miss[word], len(names)) - 0.01 * weights, 1.0), (miss.sum(), 0.5), (seen - uses - 0.1 * steps, 0.3))):
            grown[k] = grown[k] + slope**2
            change = rate * slope / np.sqrt(grown[k])
            if k == 0:
                weights = weights + change
            elif k == 1:
                bias += change
            else:
                steps = np.clip(steps + change, -5, 5)
    emissions = bias + np.bincount(word, weights[form], len(vocabulary))
    scale = _fit_scale(_summary(tag(emissions[codes], lengths, steps)[0], lengths), y)
    return ToxicityModel({f: w for f, w in zip(names, weights.round(4).tolist()) if w}, float(bias), steps, scale)


def _score(model: ToxicityModel):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = _Weights(model)
        for batch in batches:
            ids, texts = batch.column(0), batch.column(1)
            at = 0
            while at < len(texts):
                flat, lengths, start, held = [], [], at, 0
                while at < len(texts) and held < TOKENS:
                    words = (texts[at].as_py() or "").lower().split()
                    flat.append(np.fromiter(map(weights.__getitem__, words), float, len(words)))
                    lengths.append(len(words))
                    held += len(words)
                    at += 1
                lengths = np.array(lengths)
                marginals = tag_long(np.concatenate(flat), lengths, model.steps)
                summary = _summary(marginals, lengths)
                spans = [[] for _ in lengths]
                for k in np.flatnonzero(summary[:, 0] >= 0):
                    begin = lengths[:k].sum()
                    found = marginals[begin : begin + lengths[k]] >= 0.5
                    places = [m.span() for m in re.finditer(r"\S+", texts[start + int(k)].as_py())]
                    spans[k] = [{"begin": a, "end": b} for (a, b), hit in zip(places, found) if hit]
                yield pa.record_batch(
                    [ids.slice(start, at - start), pa.array(model.score(summary)),
                     pa.array(spans, pa.list_(pa.struct([("begin", pa.int32()), ("end", pa.int32())])))],
                    ["doc_id", "score", "spans"])

    return run


def labelled_sample(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE, chars: int = SAMPLE_CHARS) -> tuple[list[str], list[int]]:
    """Whole texts and labels of about ``sample`` documents of each class, chosen by a hash of their id."""
    labels = labels.where("toxic in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    counts = dict(labels.groupBy("toxic").count().collect())
    share = F.when(F.col("toxic") == 1, sample / max(counts.get(1, 0), sample)).otherwise(sample / max(counts.get(0, 0), sample))
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000
    chosen = F.broadcast(labels.where(place < share))  # about 2 * sample ids
    rows = docs.select("doc_id", "text").where(F.length("text") <= chars).join(chosen, "doc_id").select("doc_id", "text", "toxic").collect()
    rows.sort()
    return [r.text for r in rows], [r.toxic for r in rows]


def held_out(doc_id: Column) -> Column:
    """A fixed fifth of all documents, whose labels no model may learn from."""
    return F.coalesce(F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(5)) == 0, F.lit(False))


def without_toxic(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """The rows that aren't found toxic; each is judged by its own text, whatever its id."""
    model = fit(*labelled_sample(docs, labels.where(~held_out(F.col("doc_id"))), sample))
    rows = docs.select(F.struct(*docs.columns).alias("doc_id"), F.col("text").cast("string").alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    scored = rows.mapInArrow(_score(model), f"doc_id {kind}, score double, spans array<struct<begin:int,end:int>>")
    return scored.where("score < 0.5").select("doc_id.*")


def score_toxicity(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """``doc_id, held_out, score, predicted, spans`` for every document.

    ``labels`` (``doc_id, toxic``) teach the model, but for those of held-out documents.
    ``spans`` are the character offsets of toxic tokens.  Null, empty and blank texts have
    no tokens and get the lowest score.  Repeated rows are scored alike; further columns are ignored.
    """
    model = fit(*labelled_sample(docs, labels.where(~held_out(F.col("doc_id"))), sample))
    scored = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        _score(model), "doc_id long, score double, spans array<struct<begin:int,end:int>>")
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "spans")
