"""Repeating stretches of made-up texts, against a plain search of every period."""

import random
import re

import numpy as np
import pytest

from glowgrid.llm import word_runs

WORD = re.compile("[^\x20\x09-\x0D]+")


def plain_runs(words):
    found = []
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            start = i
            while i + q < len(words) and words[i] == words[i + q]:
                i += 1
            length = i - start + q
            own = words[start:start + length]
            smallest = not any(q % p == 0 and own[p:] == own[:-p] for p in range(1, q))
            if length >= max(6, 4 * q) and smallest:
                found.append((start, length, q))
            i += i == start
    return sorted(found, key=lambda r: (r[0], r[2]))


def collapsed(words, runs):
    drop = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in drop)


def made_up(draw, most=60):
    words = []
    while len(words) < draw.randint(0, most):
        part = [draw.choice("abAé") for _ in range(draw.randint(1, 9))]
        words += part * draw.choice([1, 1, 2, 4, 7])
        if draw.random() < 0.2:
            words += words[:draw.randint(1, len(words))] * draw.randint(1, 5)
    return words


def test_runs_equal_a_plain_search(spark):
    draw = random.Random(5)
    texts = [None, "", " \t\n", "one", "a a a a a", "a a a a a a", "ha " * 9000, "\n" + "x y\tz " * 5 + "x end"]
    texts += [draw.choice(["", " "]) + "".join(w + draw.choice([" ", "\n", "  "]) for w in made_up(draw)) for _ in range(300)]
    rows = [*enumerate(texts), (3, texts[8]), (3, texts[8]), (None, "b b b b b b b")]
    docs = spark.createDataFrame([(k, t, k) for k, t in rows], "doc_id long, text string, runs long")
    got = word_runs.with_runs(docs).collect()
    assert len(got) == len(rows)
    for row in got:
        assert row.runs == row.doc_id
        words = WORD.findall(row.text or "")
        expected = plain_runs(words) if len(words) < 5000 else [(0, 9000, 1)]
        assert [tuple(r) for r in row.runs_] == expected
        assert row.collapsed == collapsed(words, expected)


@pytest.mark.parametrize("words", [np.zeros(200_000, int), np.arange(200_000) % 20_011, np.arange(200_000)])
def test_long_texts_take_no_square_time(words):
    text, start, end, period = word_runs.find_runs(np.unique(words, return_inverse=True)[1], np.array([0, len(words)]))
    distinct = len(set(words.tolist()))
    assert list(zip(start.tolist(), end.tolist(), period.tolist())) == ([(0, len(words), distinct)] if distinct < 50_000 else [])


def test_empty_table(spark):
    assert word_runs.run_report(spark.createDataFrame([], "doc_id long, text string")).collect() == []
