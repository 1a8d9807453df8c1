"""Exact copies among made-up texts, against grouping them in a dictionary."""

import hashlib
import random
import re
from collections import defaultdict

import numpy as np

from glowgrid.llm import exact_copies


def plain(rows):
    groups = defaultdict(list)
    for key, text in rows:
        bare = re.sub("[\x20\x09-\x0D]", "", text or "")
        groups[bare].append((-len(text or ""), key is None, key if key is not None else 0))
    out = []
    for key, text in rows:
        bare = re.sub("[\x20\x09-\x0D]", "", text or "")
        best = min(groups[bare])
        out.append((key, None if best[1] else best[2], len(groups[bare]), hashlib.sha256(bare.encode()).hexdigest()))
    return sorted(out, key=str)


def result(found):
    return [(r.key, r.keep, r.copies, r.digest.hex()) for r in found], sum(r.kept for r in found)


def test_history_in_deliveries_equals_one_grouping(spark, monkeypatch):
    monkeypatch.setattr(exact_copies, "SHARD_DIGESTS", 20)
    monkeypatch.setattr(exact_copies, "LOOKED_UP", 7)
    draw = random.Random(2)
    bases = ["a b", "ab", "A b", "é\x85x", "中 文", "", " \t\n\x0b\f\r", "x\x1cy", "long " * 4000] + [f"text {k}" for k in range(90)]
    rows = [(k, None if k == 5 else draw.choice(["", " ", "\n\n"]).join(draw.choice(bases[:3] if k % 3 else bases))) for k in range(400)]
    rows += [(None, "ab"), (None, "only without key"), (7, "ab"), (7, "ab"), (900, "new  one"), (901, "newone")]
    docs = spark.createDataFrame([(k, t, 1, "x") for k, t in rows], "doc_id long, text string, row int, digest string")
    found = exact_copies.text_digests(docs)
    part = exact_copies.F.pmod(exact_copies.F.xxhash64("row"), exact_copies.F.lit(3))
    history = exact_copies.indexed(exact_copies.grouped(found.where(part == 0)))
    for k in (1, 2):
        history = exact_copies.extended(history, found.where(part == k))
    got, kept = result(exact_copies.decisions(found, history).collect())
    assert sorted(got, key=str) == plain(rows)
    assert kept == len({r[3] for r in got})


def test_unknown_texts_are_not_members(spark):
    known = exact_copies.text_digests(spark.createDataFrame([(1, "a"), (2, "b")], "doc_id int, text string"))
    asked = exact_copies.text_digests(spark.createDataFrame([(3, "b "), (4, "c")], "doc_id int, text string"))
    found = exact_copies.look_up(asked, exact_copies.indexed(exact_copies.grouped(known))).collect()
    assert {(r.key, r.keep, r.copies) for r in found} == {(3, 2, 1), (4, None, None)}


def test_every_digest_has_a_slot_of_its_own():
    digests = np.random.default_rng(1).integers(0, 1 << 63, (5000, 4)).astype(np.uint64)
    digests[1:100, :3] = digests[0, :3]  # differ in their last part only
    index = exact_copies.perfect_hash(digests)
    assert sorted(exact_copies.slots(digests, *index)) == list(range(5000))


def test_empty_table(spark):
    rows = exact_copies.text_digests(spark.createDataFrame([], "doc_id long, text string"))
    history = exact_copies.extended(exact_copies.indexed(exact_copies.grouped(rows)), rows)
    assert exact_copies.decisions(rows, history).collect() == []
