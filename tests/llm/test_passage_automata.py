import hashlib

import numpy as np
import pytest

from examlens.llm import passage_automata, queries
from examlens.llm.passage_automata import SuffixAutomaton, drop_repeated_words


def brute(rows, length):
    """rows: id and text. The words kept and the number removed of each row."""
    last = 1 << 63
    first, out = {}, []
    for i, text in rows:
        words = (text or "").encode().split()
        for a in range(len(words) - length + 1):
            window = tuple(words[a : a + length])
            first[window] = min(first.get(window, last), last if i is None else i)
    for i, text in rows:
        words = (text or "").encode().split()
        gone = set()
        for a in range(len(words) - length + 1):
            if first[tuple(words[a : a + length])] < (last if i is None else i):
                gone |= set(range(a, a + length))
        out.append((i, len(words), b" ".join(w for n, w in enumerate(words) if n not in gone).decode()))
    return out


def made_up(rng, rows):
    """Texts over a small vocabulary that share passages, whole and in part."""
    vocabulary = ["año", "b", " ", "c-d", "E", "e", "ñu", "x" * 40, *map(str, range(60))]

    def words(n):
        return [vocabulary[i] for i in rng.integers(0, len(vocabulary), n)]

    passages = [words(int(n)) for n in rng.integers(8, 60, 12)]
    texts = []
    for _ in range(rows):
        parts = []
        for _ in range(rng.integers(0, 5)):
            passage = passages[rng.integers(0, 12)]
            cut = int(rng.integers(0, len(passage)))
            parts += words(int(rng.integers(0, 9))) + (passage if rng.random() < 0.6 else passage[cut:])
        texts.append("".join(w + " \t\n\r\v"[rng.integers(0, 5)] * int(rng.integers(1, 3)) for w in parts))
    return texts


@pytest.mark.parametrize("length, gram, small", [(8, 3, True), (50, 12, False), (2, 2, True), (1, 1, False)])
def test_same_as_brute_force(spark, monkeypatch, length, gram, small):
    monkeypatch.setattr(passage_automata, "GRAM", gram)
    if small:
        monkeypatch.setattr(passage_automata, "SHARD_WORDS", 90)
        monkeypatch.setattr(passage_automata, "READER_WORDS", 200)
    texts = made_up(np.random.default_rng(length), 120)
    rows = [(i * 7 % 121, t) for i, t in enumerate(texts)]
    long = " ".join(texts)
    rows += [(130, None), (131, ""), (132, " \n"), (133, long), (-5, texts[3]), (None, texts[4]), (None, texts[5] + " z " + texts[4])]
    rows += [(140, texts[6]), (140, texts[7]), (140, texts[7]), (150, long)]  # an id with two texts, one of them twice
    table = spark.createDataFrame([(i, t, "k") for i, t in rows], "doc_id long, text string, kept string").repartition(4)
    spans = passage_automata.repeated_spans
    monkeypatch.setattr(passage_automata, "repeated_spans", lambda *a: spans(*a, gram=gram))
    got = drop_repeated_words(table, length)
    assert got.columns == ["doc_id", "n_words", "spans", "kept"]
    found = [(r["doc_id"], r["n_words"], r["kept"]) for r in got.collect()]
    assert sorted(found, key=repr) == sorted(brute(rows, length), key=repr)


def test_automaton_tells_the_least_document():
    automaton = SuffixAutomaton()
    for document, text in [(5, "a b c a b d"), (2, "b d"), (9, "c a b c a b")]:
        automaton.add(text.encode().split(), document)
    automaton.close()

    def spans(text, document, length):
        return list(automaton.spans(text.encode().split(), document, length))

    assert spans("a b c a b d", 6, 6) == [(0, 6)]
    assert spans("a b c a b d", 5, 2) == [(4, 6)]
    assert spans("x c a b c x b d", 10, 3) == [(1, 5)]
    assert spans("x c a b c x b d", 10, 2) == [(1, 5), (6, 8)]
    assert spans("a b", 2, 1) == []


def test_no_documents(spark):
    assert drop_repeated_words(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_digests_of_a_table(spark, tmp_path):
    texts = made_up(np.random.default_rng(1), 60)
    rows = list(enumerate(texts)) + [(70, None), (71, " ".join(texts)), (72, " ".join(texts[5:]))]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {tuple(r) for r in queries.documents_without_repeated_words(spark, str(tmp_path)).collect()}
    assert got == {(i, n, n - len(kept.encode().split()), hashlib.sha256(kept.encode()).hexdigest()) for i, n, kept in brute(rows, 50)}
