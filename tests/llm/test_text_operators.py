"""The text operators on small made-up rows, against plain Python or the tokenizers library."""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from glowgrid.llm import (byte_pairs, divergence, fixity, language_model, leakage, main_text, near_copies, secret_scan,
                          token_files, toxicity)

LOWER = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})
WORD = re.compile("[^\x20\x09-\x0D]+")


def some_texts(n=60):
    draw = random.Random(4)
    words = [a + b for a in ("ba", "Ko", "é", "tu", "x1") for b in ("n", "ra", "lim.", ",", "so")]
    texts = [" ".join(draw.choices(words, k=draw.randint(1, 90))) for _ in range(n)]
    near = [t.replace("ban", "other", 1) for t in texts[:20]]
    return [None, "", "  \n\t", "one", "<|endoftext|> don't\x1c中 文", "long " * 5000] + texts + near + texts[:5]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en", "a") for i, t in enumerate(some_texts())]
    # a repeated row, a repeated key, a null key, and columns that clash with those the operators add
    return spark.createDataFrame([*rows, rows[10], (3, "a text of its own under a used key", None, None), (None, rows[12][1], None, None)],
                                 "doc_id long, text string, score string, hit_words string")


def shingles(text):
    words = WORD.findall((text or "").translate(LOWER))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_copies_equal_all_pairs(docs):
    rows = [(r.doc_id, shingles(r.text)) for r in docs.collect()]
    group = list(range(len(rows)))
    for i, (_, a) in enumerate(rows):
        for j, (_, b) in enumerate(rows[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    expected = []
    for k, (key, own) in enumerate(rows):
        keys = [x for x, g in zip((r[0] for r in rows), group) if g == group[k] and x is not None]
        expected.append((key, len(own), min(keys) if own and keys else key))
    got = [(r.doc_id, r.n_shingles, r.group) for r in near_copies.near_copy_groups(docs).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)


def test_large_regions_are_joined_in_tiles(spark, monkeypatch):
    monkeypatch.setattr(near_copies, "TILE_POINTS", 4)
    monkeypatch.setattr(near_copies, "TILE_SHINGLES", 300)
    base = [f"w{i}" for i in range(100)]
    texts = [" ".join([*base[:i], f"edit{i}", *base[i + 1:]]) for i in range(5, 25)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.group for r in near_copies.near_copy_groups(docs).collect()} == {0}
    assert near_copies.without_near_copies(docs).count() == 1


def test_empty_tables(spark, docs):
    none = docs.where("false")
    benchmark = spark.createDataFrame([], "item_id long, text string")
    assert near_copies.near_copy_groups(none).count() == 0
    assert leakage.find_passages(none, benchmark).count() == 0
    assert leakage.without_passages(docs, benchmark).count() == docs.count()
    assert toxicity.score(none, toxicity.fit([])).count() == 0
    assert secret_scan.judge(secret_scan.findings(none), secret_scan.train(secret_scan.findings(none).withColumn("label", F.lit(1)))).count() == 0
    assert divergence.quality(none.withColumn("lang", F.lit("en")).select("doc_id", "lang", "text")).count() == 0
    assert token_files.read_tokens(token_files.write_tokens(none, byte_pairs.vocabulary_text(None, "word_bpe_49k.json"))).count() == 0


def test_benchmark_passages_equal_a_plain_search(spark, docs):
    texts = [r.text for r in docs.collect()]
    items = [(1, " ".join((texts[20] or "").split()[3:25])), (2, "one"), (2, texts[30]), (3, None), (None, texts[31]), (4, "no such words here")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    word = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    windows = {}
    for item, text in items:
        own = word.findall((text or "").translate(LOWER))
        for i in range(max(1, len(own) - 9) if own and item is not None else 0):
            windows.setdefault(tuple(own[i:i + 10]), set()).add(str(item))
    for r in leakage.find_passages(docs, benchmark).collect():
        own, hits, found = word.findall((r.text or "").translate(LOWER)), set(), set()
        for window, names in windows.items():
            for i in range(len(own) - len(window) + 1):
                if tuple(own[i:i + len(window)]) == window:
                    hits |= set(range(i, i + len(window)))
                    found |= names
        assert (r.n_words, r.hit_words_, r.item_ids) == (len(own), sorted(hits), sorted(found))


def test_several_pattern_blocks_add_up(spark, docs, monkeypatch):
    texts = [r.text for r in docs.where("length(text) > 200").orderBy("doc_id").limit(6).collect()]
    benchmark = spark.createDataFrame(list(enumerate(texts)), "item_id long, text string")
    whole = leakage.find_passages(docs, benchmark).select("doc_id", "text", "n_words", "hit_words_", "item_ids")
    expected = sorted(map(str, whole.collect()))
    monkeypatch.setattr(leakage, "BLOCK_BYTES", 1)
    parts = leakage.find_passages(docs, benchmark).select("doc_id", "text", "n_words", "hit_words_", "item_ids")
    assert sorted(map(str, parts.collect())) == expected


def test_ids_equal_the_tokenizers_library(docs):
    from tokenizers import Tokenizer
    content = byte_pairs.vocabulary_text(None, "byte_bpe_50k.json")
    library = Tokenizer.from_str(content)
    rows = byte_pairs.decode(byte_pairs.encode(docs, content), content).collect()
    assert len(rows) == docs.count()
    for r in rows:
        ids = library.encode(r.text or "", add_special_tokens=False).ids
        assert np.frombuffer(r.token_ids, "<u4").tolist() == ids
        assert r.decoded == library.decode(ids, skip_special_tokens=False)


def test_token_files_read_back(docs, monkeypatch):
    from tokenizers import Tokenizer
    monkeypatch.setattr(token_files, "BLOCK_TOKENS", 500)
    content = byte_pairs.vocabulary_text(None, "word_bpe_49k.json")
    library = Tokenizer.from_str(content)
    expected = sorted((str(r.doc_id), library.encode(r.text or "", add_special_tokens=False).ids + [2]) for r in docs.collect())
    blocks = token_files.write_tokens(docs, content)
    assert sorted((str(r.key), np.frombuffer(r.ids, "<u4").tolist()) for r in token_files.read_tokens(blocks).collect()) == expected
    some = token_files.read_tokens(blocks, [3, 16, 999_999]).collect()
    assert sorted((str(r.key), np.frombuffer(r.ids, "<u4").tolist()) for r in some) == [x for x in expected if x[0] in ("3", "16")]


def test_index_is_minimal_and_perfect():
    keys = np.random.default_rng(1).choice(10**12, 5000, replace=False) - 5 * 10**11
    index = token_files.build_index(keys)
    assert len(index[1]) == len(keys) and (token_files.look_up(keys, *index) == np.arange(5000)).all()
    assert (token_files.look_up(np.arange(2 * 10**12, 2 * 10**12 + 5000), *index) >= 0).sum() < 3


def test_model_probabilities_sum_to_one():
    draw = np.random.default_rng(2)
    weights = [draw.normal(0, 1, (language_model.SYMBOLS, language_model.VECTOR_SIZE)).astype(np.float32) for _ in range(3)]
    first, second, norm = language_model.log_tables([*weights, draw.normal(0, 1, language_model.SYMBOLS).astype(np.float32)])
    for a, b in ((0, 0), (5, 900), (1500, 3)):
        assert abs(np.exp(first[a] + second[b] - norm[a, b]).sum() - 1) < 1e-3


def test_language_model_counts_and_gain(spark):
    draw = random.Random(1)
    kinds = [[f"{p}{i}" for i in range(30)] for p in ("ab", "cd")]  # two made-up languages
    texts = [" ".join(draw.choices(draw.choice(kinds), k=60)) for _ in range(400)] + [None, "", "never seen"]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    counts = language_model.word_counts(docs.limit(400))
    total = counts.agg(F.sum("n")).first()[0]
    rows = language_model.score(docs, counts, docs).collect()
    assert total == 400 * 61 and len(rows) == 403
    assert sum(r.score for r in rows) > sum(r.base_score for r in rows)


def test_toxicity_on_held_out_texts(spark):
    draw = random.Random(2)
    plain = [f"word{i}" for i in range(300)]

    def text(bad):
        return " ".join(draw.choices(plain, k=40) + (draw.choices(["nastyone", "nastytwo"], k=2) if bad else []))

    rows = [(i, text(i % 5 == 0), int(i % 5 == 0)) for i in range(1500)]
    model = toxicity.train(spark.createDataFrame(rows[:1000], "doc_id long, text string, label int"))
    assert len(model[0]) < 200
    held = toxicity.score(spark.createDataFrame(rows[1000:], "doc_id long, text string, label int"), model).collect()
    assert np.mean([(r.score >= 0.5) == r.label for r in held]) > 0.97


def test_main_text_leaves_the_frame_out():
    prose = "The river is long and it runs to the sea, as it was in the time of the old kings."
    page = (f"<html><head><title>t</title><script>var a='<p>';</script></head><body><nav><a href=x>Home</a></nav><div class='cookie notice'>{prose}</div>"
            f"<article><h1>Rivers &amp; seas</h1><p>{prose}<p>Short.<ul><li><a href=a>{prose}</a></ul></article><form>{prose}</form>"
            f"<div id=comments><p>{prose}</div><footer>{prose}</footer>")
    assert main_text.main_text(page) == f"Rivers & seas {prose} Short."
    assert main_text.main_text("") == ""


def test_layout_names_keep_the_article():
    prose = "The river is long and it runs to the sea, as it was in the time of the old kings."
    other = "All of this is only for the people who have come to the end of a page and want to read more."
    article = f'<header class="entry-header"><h1>Rivers</h1></header><p>{prose}</p>'
    for page in (f'<div class="content no-sidebar"><p>{prose}</p></div>', f'<div class="sidebar"><p>{prose}</p><div id="comments">{other}</div></div>',
                 f'<div class="sidebar"><main>{prose}</main></div><div class="related"><article>Read more.</article></div>'):
        assert main_text.main_text(page) == prose
    for page in (f'<article>{article}</article><div class="site-footer">{other}</div>',
                 f'<div class="layout sidebar"><nav>{other}</nav><article>{article}</article></div><div class="cookie-notice">{other}</div>',
                 f'<main><article>{article.replace("entry-", "")}</article><div id="comments"><article>{other[:80]}</article></div></main>'):
        assert main_text.main_text(page) == f"Rivers {prose}"


def test_quality_counts(spark, docs):
    rows = divergence.measures(docs.select("doc_id", "text", F.col("text").alias("own"))).collect()
    for r in rows:
        text = r.own or ""
        words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
        runs = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        hit = {j for i, x in enumerate(runs) if runs.count(x) > 1 for j in (i, i + 1, i + 2)} if len(words) < 1000 else set(range(len(words)))
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(hit))


def test_small_languages_have_references_too(spark, monkeypatch):
    monkeypatch.setattr(divergence, "LANGUAGES", 2)
    monkeypatch.setattr(divergence, "LEAST_TEXTS", 1)

    def text(i, n):
        return " ".join("".join(chr(97 + int(d)) for d in str(10**6 + 1000 * i + k)) for k in range(n))

    rows = [(i, f"l{i:02}", text(i, 80)) for i in range(3)] + [(99, "small", text(99, 60).upper())]
    got = divergence.quality(spark.createDataFrame(rows, "doc_id long, lang string, text string")).collect()
    assert len(got) == len(rows) and all(r.kept and r.character_distance < 0.01 for r in got)


def test_junk_under_a_tag_of_its_own_stays_out(spark):
    draw = random.Random(8)
    common = [w for words in (divergence.COMMON_WORDS["en"], ["river", "house", "carried", "morning", "letters"]) for w in words]
    prose = [(i, "en", " ".join(draw.choices(common, k=120)) + ".") for i in range(60)]
    junk = [(100 + i, "xx" if i == 0 else "en", " ".join("".join(draw.choices("#*$%&|<>0123456789", k=6)) for _ in range(80))) for i in range(11)]
    got = {r.doc_id: r.kept for r in divergence.quality(spark.createDataFrame(prose + junk, "doc_id long, lang string, text string")).collect()}
    assert {k for k, kept in got.items() if kept} == {i for i, _, _ in prose}


def test_prose_and_code_are_no_secrets():
    for text in ("The secret: patience and time.", "def f(token: str) -> None:", "token = next(tokens)", "def login(password: str, key: Optional[str] = None)"):
        assert secret_scan.candidates(text) == []
    # made-up credentials
    for text, value in (("Password: swordfish", "swordfish"), ('token: "abc"', "abc"), ("secret = x9", "x9"), ("?token=abc&b=c", "abc")):
        assert [text[a:b] for a, b in secret_scan.candidates(text)] == [value]


def test_secrets_are_masked_and_numbers_stay(spark):
    # made-up credentials
    draw = random.Random(3)
    rows = []
    for i in range(200):
        key = hashlib.sha1(str(i).encode()).hexdigest()
        rows.append((i, f'some words token = "{key}" and more words' if i % 2 else f"call {draw.randint(10**15, 10**16)} or see the docs/v1.2/page12345"))
    docs = spark.createDataFrame([*rows, (1000, None), (1001, "")], "doc_id long, text string")
    model = secret_scan.train(secret_scan.findings(docs).withColumn("label", secret_scan.marked()))
    for r in secret_scan.masked(docs, model).collect():
        assert (secret_scan.MASK in (r.text or "")) == (r.doc_id < 1000 and r.doc_id % 2 == 1)
        if r.doc_id % 2 == 0:
            assert r.text == dict([*rows, (1000, None)])[r.doc_id]


def test_assigned_secrets_of_any_form_are_masked(spark):
    # made-up credentials
    short = [('password = "Summer2024"', 'password = "[secret]"'), ("Password: swordfish, then", "Password: [secret], then"),
             ('{"pwd":"$a b\\"c!","user":"joe"}', '{"pwd":"[secret]","user":"joe"}'), ("/login?token=abc&user=joe", "/login?token=[secret]&user=joe"),
             ("secret = wJalrXUtnFEMI/K7MDENG/bPxRfiCYEXAMPLEKEY", "secret = [secret]"), ("secret token = 1234", "secret token = [secret]"),
             ('password = "" and more', 'password = "" and more'), ("the secret garden of the secretary", "the secret garden of the secretary")]
    keys = [f'some words token = "{hashlib.sha1(str(i).encode()).hexdigest()}" or see the docs/v1.2/page12345' for i in range(200)]
    docs = spark.createDataFrame(list(enumerate([x for x, _ in short] + keys)), "doc_id long, text string")
    model = secret_scan.train(secret_scan.findings(docs).withColumn("label", secret_scan.marked()))
    got = {r.doc_id: r.text for r in secret_scan.masked(docs, model).collect()}
    assert [got[i] for i in range(len(short))] == [x for _, x in short]
    assert all(got[i] == 'some words token = "[secret]" or see the docs/v1.2/page12345' for i in range(len(short), len(got)))


def test_audit_finds_changed_records(spark):
    pages = [(i, f"http://h/{i}", f"<p>{i}</p>" * (i * 40)) for i in range(60)]

    def replica(rows):
        path = fixity.write_archive(spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1))
        files = spark.read.format("binaryFile").load(path)
        return fixity.read_archive(files.withColumn("path", F.lit("a")))

    kept = replica(pages)
    assert fixity.audit(kept, replica(pages)).count() == 0
    changed = [(i, u, h[:-1] if i == 7 else h) for i, u, h in pages if i != 30]
    found = {(r.record, r.state) for r in fixity.audit(kept, replica([*changed, (99, None, None)])).collect()}
    assert found == {("<urn:page:7>", "damaged"), ("<urn:page:30>", "missing"), ("<urn:page:99>", "extra")}
