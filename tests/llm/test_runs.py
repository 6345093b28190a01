"""Periodic runs against a search of every period, on made-up words."""

import random

import numpy as np

from lapsekit.llm.runs import find_runs, runs_of, surviving_stretches


def _all_runs(words):
    """Every maximal stretch with every period, without those that have a smaller one."""
    n, runs = len(words), {}
    for period in range(1, n // 4 + 1):
        start = 0
        while start < n - period:
            end = start
            while end < n - period and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if length >= max(6, 4 * period) and (start, length) not in runs:
                runs[start, length] = period
            start = max(end, start + 1)
    return sorted((start, length, period) for (start, length), period in runs.items())


def _texts(seed=2, n=300):
    rng = random.Random(seed)
    texts = []
    for _ in range(n):
        words = []
        while len(words) < rng.randint(0, 90):
            cycle = rng.choices("abcde", k=rng.randint(1, 7))
            words += (cycle * 9)[: rng.randint(1, 6) * len(cycle) + rng.randint(0, 3)]
        texts.append(words)
    return [*texts, list("aaaaa"), list("aaaaaa"), list("abababab"), list("abababa"), ["x", "y"] * 2000 + ["z"] + ["y"] * 3000]


def test_runs_equal_a_search_of_every_period():
    for words in _texts():
        numbers = np.array([ord(w) for w in words], np.int64)
        found = sorted((a + start, length, period) for a, b in surviving_stretches(numbers, np.zeros(len(words), np.int64))
                       for start, length, period in runs_of(numbers[a:b]))
        assert found == _all_runs(words) == runs_of(numbers)


def test_whole_documents(spark):
    texts = [*(" ".join(words) for words in _texts(n=80)), None, "", " \n\t", "one", "a\xa0b " * 5, "é é\té\né é é x", "a b c d " * 30_000]
    schema = "doc_id long, text string, runs string, n_words string"  # with names that the operator uses itself
    rows = find_runs(spark.createDataFrame([(k, t, "r", "n") for k, t in enumerate(texts)], schema).repartition(3)).collect()
    assert len(rows) == len(texts)
    for row in rows:
        words = (texts[row.doc_id] or "").encode().split()
        runs = _all_runs(words) if len(words) < 10_000 else [(0, 120_000, 4)]
        gone = {k for start, length, period in runs for k in range(start + period, start + length)}
        assert (row.n_words, [tuple(r) for r in row.runs]) == (len(words), runs)
        assert bytes(row.collapsed) == b" ".join(w for k, w in enumerate(words) if k not in gone)


def test_repeated_and_missing_rows(spark):
    twice = spark.createDataFrame([(1, "a " * 9), (1, "a " * 9), (None, "b")], "doc_id long, text string")
    assert sorted(len(r.runs) for r in find_runs(twice).collect()) == [0, 1, 1]
    assert find_runs(twice.limit(0)).count() == 0
