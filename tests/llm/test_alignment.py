"""Alignment of two vocabularies on made-up texts, against whole texts encoded one by one."""

import hashlib
import os
import random
from collections import Counter
from itertools import accumulate

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from glowgrid.llm import alignment
from glowgrid.llm.byte_pairs import BYTE_LETTERS, vocabulary_text


@pytest.fixture(scope="module")
def vocabularies():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return vocabulary_text(None, "byte_bpe_50k.json"), file.read()


def plain(texts, vocabularies):
    """Expected rows: both tokenizers over each whole text, every pair of tokens compared."""
    first = Tokenizer.from_str(vocabularies[0])
    first.encode_special_tokens = True
    second = SentencePieceProcessor(model_proto=vocabularies[1])
    letters = {letter: byte for byte, letter in BYTE_LETTERS.items()}

    def bytes_of(token):
        return bytes([int(token[3:5], 16)]) if token.startswith("<0x") and len(token) == 6 else token.replace("\u2581", " ").encode()

    rows, pairs = [], Counter()
    for text in texts:
        a = first.encode(" " + text, add_special_tokens=False) if text else None
        tokens = [[(k, bytes(letters[c] for c in t)) for k, t in zip(a.ids, a.tokens)] if text else [],
                  [(k, bytes_of(second.id_to_piece(k))) for k in second.encode(text)]]
        if any(b"".join(t for _, t in own) != (" " + text).encode() for own in tokens):
            tokens = [[], []]
        spans = []
        for own in tokens:
            ends = [*accumulate(len(t) for _, t in own)]
            spans.append([(end - len(t), end, k) for end, (k, t) in zip(ends, own)])
        links = [(x[2], y[2]) for x in spans[0] for y in spans[1] if x[0] < y[1] and y[0] < x[1]]
        ends = sorted({x[1] for x in spans[0]} & {y[1] for y in spans[1]})
        groups = []
        for start, end in zip([0, *ends], ends):
            groups.append("|".join(",".join(str(k) for s, e, k in own if start <= s and e <= end) for own in spans))
        pairs.update(links)
        rows.append((len(spans[0]), len(spans[1]), links, groups))
    highest = Counter()
    for (_, b), n in pairs.items():
        highest[b] = max(highest[b], n)
    return [(n_a, n_b, len(groups), len(links), sum(pairs[x] == highest[x[1]] for x in links), sum(pairs[x] for x in links),
             hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "") for n_a, n_b, links, groups in rows]


@pytest.mark.parametrize("most", [alignment.HEAD_PAIRS, 40, 0])
def test_alignments_equal_whole_texts(spark, vocabularies, most):
    draw = random.Random(3)
    parts = ["the ", "Ing", " ", "  ", "\n", "\t\r\n", "é", "中文", "don't", "▁", "\x00", "　", "<|endoftext|>", "</s>", "12345", "🙂", ". "]
    texts = [None, "", " ", "a ", "  a", "no\nspace", "word " * 3000] + ["".join(draw.choices(parts, k=draw.randint(1, 25))) for _ in range(150)]
    texts += texts[3:20] * 3
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)] + [(None, "a ", "x")], "doc_id long, text string, links string")
    got = {r.doc_id: tuple(r)[1:] for r in alignment.alignments(docs, *vocabularies, most=most).collect()}
    expected = plain([t or "" for t in texts] + ["a "], vocabularies)
    assert got == dict(zip([*range(len(texts)), None], expected))


def test_empty_table(spark, vocabularies):
    assert alignment.alignments(spark.createDataFrame([], "doc_id long, text string"), *vocabularies).collect() == []
