"""Voting rules, manifest proofs and token alignment against plain Python, on small rows made up for the tests."""

import hashlib
import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from ledgerspark.llm import merkle_manifest, quality_rules, token_alignment
from ledgerspark.llm.tokens import tokenizer_path

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, digest string, words string, block long"
PROSE = "The quick brown fox jumps over the lazy dog, and then it sleeps near number {} of the old river houses until morning comes. "


def made_up_texts():
    texts = [PROSE.format(i) + PROSE.format(i + 7)[: 20 + i] for i in range(40)]
    texts += ["same line here\n" * 12, "one two three four five " * 9, "x", "", None, " \n\t ", "<|endoftext|> <s> a", "x▁y and more",
              "a  b   c\n\n d\te é ß 日本 語", "y" * 3000 + " tail", "Capital LETTERS matter", "aa bb cc dd ee ff aa bb cc dd ee ff gg"]
    return [*texts, texts[0], texts[0]]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """A documents table with columns that could clash with working ones; sources and languages are null at times."""
    rows = [(i * 3, None if i % 5 == 0 else f"s{i % 4}", ["en", None, "dé", "one"][min(i % 4, 3 if i == 3 else i % 3)], None if i % 6 == 0 else i,
             t, "clash", "clash", 1) for i, t in enumerate(made_up_texts())]
    root = tmp_path_factory.mktemp("corpus")
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(str(root / "documents.parquet"))
    spark.createDataFrame([], SCHEMA).write.parquet(str(root / "none" / "documents.parquet"))
    return str(root)


def documents(spark, folder):
    return sorted((r.asDict() for r in spark.read.parquet(f"{folder}/documents.parquet").collect()), key=lambda r: r["doc_id"])


def counted(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
    repeated = {i + k for i in range(len(words) - 4) if windows[tuple(words[i:i + 5])] > 1 for k in range(5)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_quality_counts_equal_plain_python(spark, folder):
    got = {r.doc_id: r for r in quality_rules.document_quality(spark, folder).collect()}
    for r in documents(spark, folder):
        x, want = got[r["doc_id"]], counted(r["text"])
        assert tuple(x)[1:6] == want
        failed = want[0] < 10 or 100 * want[4] > 20 * want[0]
        assert x.base_failed == failed and x.kept == (not failed and x.good_probability >= 0.5)
    assert quality_rules.document_quality(spark, f"{folder}/none").collect() == []


def test_rules_find_bad_texts_without_labels(spark):
    good = [(i, PROSE.format(i) + " ".join(f"word{chr(97 + k // 26)}{chr(97 + k % 26)}" for k in range(60))) for i in range(90)]
    bad = [(100 + i, " | ".join(f"{chr(97 + (i + k) % 26)}bcde ***" for k in range(60))) for i in range(10)]
    got = {r.doc_id: r.kept for r in quality_rules.judged(spark.createDataFrame([*good, *bad], "doc_id long, text string")).collect()}
    assert all(got[i] for i, _ in good) and not any(got[i] for i, _ in bad)


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def levels(leaves):
    out = [leaves]
    while len(out[-1]) > 1:
        out.append([sha(*out[-1][i:i + 8]) for i in range(0, len(out[-1]), 8)])
    return out


def beside(tree, i):
    path = []
    for level in tree[:-1]:
        first = i // 8 * 8
        path.append(("".join(level[first:i]), "".join(level[i + 1:first + 8])))
        i //= 8
    return path


def test_proofs_equal_plain_python(spark, folder):
    part = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    leaf = lambda r: sha(*[part(r[c]) for c in merkle_manifest.COLUMNS])
    groups = {}
    for r in documents(spark, folder):
        groups.setdefault(r["lang"], []).append(r)
    order = sorted(groups, key=lambda k: (k is not None, (k or "").encode()))
    trees = {k: levels([leaf(r) for r in groups[k]]) for k in order}
    top = levels([trees[k][-1][0] for k in order])
    want = set()
    for j, k in enumerate(order):
        for i, r in enumerate(groups[k]):
            path = beside(trees[k], i) + beside(top, j)
            held = dict(r)
            if zlib.crc32(str(r["doc_id"]).encode()) % 3 == 0 and r["text"]:
                held["text"] = re.sub("[A-Z]", lambda m: m[0].lower(), r["text"])
            up = leaf(held)
            for left, right in path:
                up = sha(left, up, right)
            want.add((r["doc_id"], trees[k][0][i], trees[k][-1][0], top[-1][0], sha(*[a + b for a, b in path]), up, up == top[-1][0]))
    got = merkle_manifest.document_manifest(spark, folder).collect()
    assert set(map(tuple, got)) == want and len(got) == len(want) and {r.verified for r in got} == {True, False}
    assert min(map(len, groups.values())) == 1  # a language with a single document is covered
    assert merkle_manifest.document_manifest(spark, f"{folder}/none").collect() == []


def test_alignment_equals_walking_both_token_lists(spark, folder, monkeypatch):
    monkeypatch.setattr(token_alignment, "BLOCK_BYTES", 2000)  # several blocks in a task
    path_b = os.path.join(os.path.dirname(tokenizer_path()), "piece_bpe_32k.model")
    a, b = Tokenizer.from_file(tokenizer_path()), SentencePieceProcessor(model_file=path_b)
    a.encode_special_tokens = True
    pair = token_alignment.Pair(tokenizer_path(), path_b)
    found, in_documents = {}, Counter()
    for r in documents(spark, folder):
        text, found[r["doc_id"]] = " " + (r["text"] or ""), None
        x, y = a.encode(text, add_special_tokens=False).ids, b.encode(text[1:])
        spelt = [b"".join(names[i] for i in ids) for names, ids in ((pair.bytes_a, x), (pair.bytes_b, y))]
        if len(text) == 1 or spelt != [text.encode()] * 2:
            continue
        i = j = end_a = end_b = 0
        links, groups, own = [], [], ([], [])
        while i < len(x) or end_a != end_b:
            if end_a == end_b:
                own = ([], [])
            step_a, step_b = end_a <= end_b, end_b <= end_a
            if step_a:
                end_a, i = end_a + len(pair.bytes_a[x[i]]), i + 1
                own[0].append(str(x[i - 1]))
            if step_b:
                end_b, j = end_b + len(pair.bytes_b[y[j]]), j + 1
                own[1].append(str(y[j - 1]))
            links.append((x[i - 1], y[j - 1]))
            if end_a == end_b:
                groups.append(",".join(own[0]) + "|" + ",".join(own[1]))
        found[r["doc_id"]] = len(x), len(y), groups, links
        in_documents.update(set(links))
    most = Counter()
    for (i, _), n in in_documents.items():
        most[i] = max(most[i], n)
    want = {d: (0, 0, 0, 0, 0, 0, "") if f is None else (
        f[0], f[1], len(f[2]), len(f[3]), sum(in_documents[k] == most[k[0]] for k in f[3]), sum(in_documents[k] for k in f[3]), sha(";".join(f[2])))
        for d, f in found.items()}
    got = {r.doc_id: tuple(r)[1:8] for r in token_alignment.document_alignment(spark, folder).collect()}
    assert got == want and sum(f is None for f in found.values()) == 3
    assert token_alignment.document_alignment(spark, f"{folder}/none").collect() == []


def test_accented_words_are_pieces_of_their_own_and_encode_as_in_the_whole_text():
    text = " où été à là, Élan × où ß.\nDe là 日本 là"
    data = np.frombuffer(text.encode(), np.uint8)
    pieces, first = token_alignment._pieces(data, np.array([0, len(data)]))
    pieces = pieces.to_pylist()
    assert pieces == [" où", " été", " à", " là,", " Élan", " ×", " où", " ß.\nDe", " là 日本 là"]
    assert first.tolist() == [0, len(pieces)]
    pair = token_alignment.Pair(tokenizer_path(), tokenizer_path(name="piece_bpe_32k.model"))
    for (apart, n), (whole, _) in zip(pair.encode(pieces), pair.encode([text])):
        assert apart.tolist() == whole.tolist() and len(n) == len(pieces)
