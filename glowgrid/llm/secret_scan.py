"""Secrets in texts: candidates by pattern, false positives removed by a random forest.

Long runs of letters, digits and key characters are candidates, and so is any
value that is assigned to a word like "password", whatever it looks like.  The forest
looks at their length, how their characters alternate, how much of them is
ordinary words, whether they look like a path or an address, and at the words
beside them.  It learns from labelled findings; where nobody has labelled any,
:func:`marked` labels those that their form or the words beside them give away,
and the forest carries that over to the rest.  Assigned values have trees of
their own: short or plain ones look like ordinary words in all other respects.
Prose and program code aren't candidates: after "secret:" or "token = " a bare word
or a call stands for itself, and after "password:" so does the name of a type.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from glowgrid.llm.tables import prepare, unused, with_columns
from glowgrid.sources.tables import table

CANDIDATE = re.compile(r"[A-Za-z0-9+/_.@:=-]*[0-9][A-Za-z0-9+/_.@:=-]*")
SHORTEST = 12
#: The forest learns from at most so many labelled findings, those with the lowest hash.
LABELLED_FINDINGS = 20_000
TREES = 25
DEPTH = 6
SECRET_FROM = 0.5
MASK = "[secret]"

#: Characters kept on either side of a finding.
BESIDE = 24
#: Words that announce a secret, and signs that assign a value to them.
WORDS = r"(?:token|secret|passw(?:or)?d|pwd|api[_-]?key|access[_-]?key|private[_-]?key|credentials?|bearer)"
ASSIGNED = WORDS + r"""[\\"'`)\]*]{0,2}\s{0,3}(?:[:=]{1,2}>?|->|>)\s{0,3}"""
ANNOUNCED = WORDS + r"\W{0,6}$"
OPENING = r"""\\?["'`]?$"""
ASSIGNING, ANNOUNCING, ASSIGNED_TO = (re.compile(x, re.I) for x in (ASSIGNED, ANNOUNCED, ASSIGNED + OPENING))
#: Each announcing word has one of these in it; most texts have none and need no slower search.
WORD_PARTS = ("token", "secret", "passw", "pwd", "key", "credential", "bearer")
#: An assigned value: what stands in quotes, or all up to a blank, a closing tag or the next field.
VALUE = re.compile(r"""(\\?["'`])((?:(?!\1)(?:\\.|[^\n]))+)\1|\\?["'`]?((?:(?!</|[,;]\\?["']|&\w+=)\S)+)""")
#: What follows an announcing word and a blank in prose and code: a word, a name or a call; after "password" names of types alone.
PLAIN = re.compile(r"[^\W\d]+(?:[.\[(].*)?")
TYPE = re.compile(r"(?:str|string|text|char|varchar|bytes?|int|integer|number|bool|boolean|any|object|optional|none|null|nil|true|false|undefined)(?:[\[(].*)?", re.I)
#: Forms that are no secrets: numbers, addresses, dates, versions and web or file paths.
HARMLESS = r"^([0-9.:+/_-]+|[^@]+@[^@]+\.[A-Za-z]+|(?i:https?:)?//.*|www\..*|[A-Za-z_-]+(/[A-Za-z0-9_.-]+)+)$"

FIELDS = "start int, length int, before string, after string, finding string"


def candidates(text: str) -> list[tuple[int, int]]:
    """Start and end of each candidate, in order and without overlaps."""
    assigned, end, folded = [], 0, text.casefold()
    for m in ASSIGNING.finditer(text) if any(part in folded for part in WORD_PARTS) else ():
        value = VALUE.match(text, m.end()) if m.end() >= end else None
        if value:
            start, end = value.span(2 if value[2] else 3)
            if not value[2]:
                end = start + len(text[start:end].rstrip(".,;:)]}>\"'`\\"))
                form = TYPE if m[0].casefold().startswith(("passw", "pwd")) else PLAIN
                if m[0][-1].isspace() and form.fullmatch(text[start:end]):
                    continue
            if end > start:
                assigned.append((start, end))
    spots, at = [], 0
    for start, end in [*assigned, (len(text), len(text))]:
        for m in CANDIDATE.finditer(text, at, start):
            value = m[0].strip(".:=-")
            first = m.start() + m[0].index(value)
            if len(value) >= SHORTEST or value and ANNOUNCING.search(text[max(0, first - BESIDE):first]):
                spots.append((first, first + len(value)))
        if end > start:
            spots.append((start, end))
        at = end
    return spots


def findings(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per candidate: ``key``, where it stands (code points), up to 24 characters on either side, and itself."""
    prepare(docs.sparkSession)
    kind = docs.schema[key].dataType

    def find(batches):
        for batch in batches:
            at, rows = [], []
            for k, own in enumerate(batch.column(1).to_pylist()):
                for start, end in candidates(own or ""):
                    at.append(k)
                    rows.append((start, end - start, own[max(0, start - BESIDE):start], own[end:end + BESIDE], own[start:end]))
            columns = list(zip(*rows)) or [()] * 5
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(at, pa.int64()))] + [
                pa.array(c, t) for c, t in zip(columns, [pa.int32(), pa.int32(), pa.string(), pa.string(), pa.string()])],
                names=["key", "start", "length", "before", "after", "finding"])

    found = docs.select(F.col(key).alias("key"), text).mapInArrow(find, f"key {kind.simpleString()}, {FIELDS}")
    return found.withColumnRenamed("key", key)


def marked() -> Column:
    """1 for findings announced as secrets, 0 for harmless forms, null for the rest.

    An assigned value is a secret in any form; keys can look like paths or numbers.
    """
    before = F.col("before")
    return (F.when(before.rlike(f"(?iU){ASSIGNED}{OPENING}"), 1).when(F.col("finding").rlike(HARMLESS), 0)
            .when(before.rlike(f"(?iU){ANNOUNCED}"), 1))


def describe(before: list[str], value: list[str], after: list[str], words: set[str]) -> np.ndarray:
    """The forest's inputs for each finding."""
    rows = []
    for left, own, right in zip(before, value, after):
        n = len(own)
        kinds = ["d" if c.isdigit() else "U" if c.isupper() else "l" if c.isalpha() else "s" for c in own]
        counts = Counter(own)
        runs = re.findall("[a-z]{3,}", own.lower())
        beside = re.findall(r"[^\W\d_]+", left.lower())
        rows.append([
            n, kinds.count("d") / n, kinds.count("U") / n, kinds.count("s") / n, sum(a != b for a, b in zip(kinds, kinds[1:])) / n,
            -sum(c / n * np.log2(c / n) for c in counts.values()), sum(len(r) for r in runs if r in words) / n,
            own.count("/") + own.count("."), own.count("@"), float(bool(re.search(r"[=:]\W{0,3}$", left))), float(left[-1:] in "\"'`" and left != ""),
            float(right[:1] in "\"'`" and right != ""), float(bool(beside) and beside[-1] in words), float(set(own.lower()) <= set("0123456789abcdef"))])
    return np.array(rows, np.float64).reshape(len(rows), 14)


def grow(inputs: np.ndarray, labels: np.ndarray, draw: np.random.Generator, depth: int = DEPTH) -> list:
    """A tree as nested [input, threshold, low, high], ending in the share of secrets."""
    share = float(labels.mean())
    if depth == 0 or share in (0.0, 1.0) or len(labels) < 4:
        return [share]
    best = (share * (1 - share) - 1e-9, None, None)
    for k in draw.choice(inputs.shape[1], 5, replace=False):
        for cut in np.unique(np.quantile(inputs[:, k], np.linspace(0.05, 0.95, 15))):
            low = inputs[:, k] <= cut
            part = low.mean()
            if 0 < part < 1:
                a, b = labels[low].mean(), labels[~low].mean()
                best = min(best, (part * a * (1 - a) + (1 - part) * b * (1 - b), int(k), float(cut)), key=lambda x: x[0])
    if best[1] is None:
        return [share]
    low = inputs[:, best[1]] <= best[2]
    return [best[1], best[2], grow(inputs[low], labels[low], draw, depth - 1), grow(inputs[~low], labels[~low], draw, depth - 1)]


def vote(tree: list, inputs: np.ndarray) -> np.ndarray:
    if len(tree) == 1:
        return np.full(len(inputs), tree[0])
    low = inputs[:, tree[0]] <= tree[1]
    out = np.empty(len(inputs))
    out[low], out[~low] = vote(tree[2], inputs[low]), vote(tree[3], inputs[~low])
    return out


def is_assigned(before: list[str]) -> np.ndarray:
    return np.array([ASSIGNED_TO.search(x) is not None for x in before], bool)


def scores(before: list[str], value: list[str], after: list[str], model: tuple[list, list, set[str]]) -> np.ndarray:
    """The share of trees that take each finding for a secret."""
    forest, for_assigned, words = model
    inputs, assigned, out = describe(before, value, after, words), is_assigned(before), np.empty(len(before))
    for trees, rows in ((forest, ~assigned), (for_assigned, assigned)):
        out[rows] = np.mean([vote(t, inputs[rows]) for t in trees], axis=0)
    return out


def train(labelled: DataFrame, most: int = LABELLED_FINDINGS) -> tuple[list, list, set[str]]:
    """Forest, forest for assigned values, and word list from findings with a ``label`` (1: a secret); rows without one are left out.

    At most ``most`` findings of each label are used.
    """
    rows = []
    for label in (0, 1):
        some = labelled.where(F.col("label") == label).select("before", "finding", "after")
        rows += [(r.before, r.finding, r.after, label) for r in
                 some.orderBy(F.xxhash64("finding", "before"), "finding", "before", "after").limit(most // 2).toLocalIterator()]
    words = Counter(w for r in rows for w in re.findall(r"[^\W\d_]{3,}", f"{r[0][r[0].find(' '):]}{r[2][:r[2].rfind(' ')]}".lower()))
    known = {w for w, n in words.most_common(20_000) if n > 1}
    if not rows:
        return [[0.0]], [[0.0]], known
    inputs = describe([r[0] for r in rows], [r[1] for r in rows], [r[2] for r in rows], known)
    labels, draw = np.array([r[3] for r in rows], float), np.random.default_rng(11)

    def forest(inputs: np.ndarray, labels: np.ndarray) -> list:
        picks = [draw.integers(0, len(labels), len(labels)) for _ in range(TREES)]
        return [grow(inputs[p], labels[p], draw) for p in picks]

    general, own = forest(inputs, labels), is_assigned([r[0] for r in rows])
    return general, forest(inputs[own], labels[own]) if own.any() else general, known


def judge(found: DataFrame, model: tuple[list, list, set[str]]) -> DataFrame:
    """Add ``score``, the share of trees that take the finding for a secret."""
    sent = found.sparkSession.sparkContext.broadcast(model)

    def make(batch: pa.RecordBatch) -> list:
        columns = {name: batch.column(k) for k, name in enumerate(batch.schema.names)}
        return [pa.array(scores(*(columns[c].to_pylist() for c in ("before", "finding", "after")), sent.value), pa.float64())]

    return with_columns(found, "score double", make)


def secret_findings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every candidate of every document with its score and the decision; the value itself is given as a digest."""
    found = findings(table(spark, base_dir, "documents"))
    model = train(found.withColumn("label", marked()))
    return judge(found, model).select("doc_id", "start", "length", F.sha2("finding", 256).alias("finding_sha256"), "score",
                                      (F.col("score") >= SECRET_FROM).alias("is_secret"))


def masked(docs: DataFrame, model: tuple[list, list, set[str]], text: str = "text") -> DataFrame:
    """The rows of ``docs`` with every secret replaced by ``MASK``; nothing else changes."""
    sent = docs.sparkSession.sparkContext.broadcast(model)
    name = unused(docs, "masked")

    def make(batch: pa.RecordBatch) -> list:
        texts = batch.column(text).to_pylist()
        spots = [(k, a, b) for k, own in enumerate(texts) for a, b in candidates(own or "")]
        if spots:
            secret = scores([texts[k][max(0, a - BESIDE):a] for k, a, _ in spots], [texts[k][a:b] for k, a, b in spots],
                            [texts[k][b:b + BESIDE] for k, _, b in spots], sent.value) >= SECRET_FROM
            for (k, a, b), yes in reversed(list(zip(spots, secret))):
                if yes:
                    texts[k] = texts[k][:a] + MASK + texts[k][b:]
        return [pa.array(texts, pa.string())]

    return with_columns(docs, f"`{name}` string", make).withColumn(text, F.col(name)).select(*docs.columns)
