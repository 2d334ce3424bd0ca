import random

from examlens.llm import decontamination
from examlens.llm.decontamination import benchmark_passages, drop_contaminated


def sentence(rnd, n):
    return ["".join(rnd.choices("abcdefgh", k=5)) for _ in range(n)]


def test_reordered_partial_and_clean_passages(spark):
    rnd = random.Random(8)
    items = [sentence(rnd, 40) for _ in range(6)]
    def filler(n):
        return sentence(rnd, n)

    reordered = items[1][20:] + filler(9) + items[1][:20]
    texts = [
        filler(30) + items[0] + filler(10), reordered, filler(10) + items[2][:20] + filler(10), filler(2000),
        items[3][:16] + filler(3) + items[3][20:], [w for w in items[4] for w in (w, "x")], items[5] + items[0],
    ]
    docs = [(i, ". ".join(" ".join(t[j : j + 7]) for j in range(0, len(t), 7)).upper()) for i, t in enumerate(texts)]
    docs += [(50, None), (51, ""), (None, " ".join(items[0]))]
    table = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, item_id int")
    bench = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)] + [(90, None), (91, "a b c")], "item_id long, text string")
    expected = {(0, 0), (1, 1), (4, 3), (6, 5), (6, 0), (None, 0)}
    assert {(r.doc_id, r.item_id) for r in benchmark_passages(table, bench).collect()} == expected
    assert {(r.doc_id, r.item_id) for r in benchmark_passages(table, bench, most_words=50).collect()} == expected
    kept = drop_contaminated(table, bench)
    assert kept.columns == table.columns
    assert {r.doc_id for r in kept.collect()} == {2, 3, 5, 50, 51, None}
    assert benchmark_passages(table, bench.limit(0)).count() == 0
    assert benchmark_passages(table.limit(0), bench).count() == 0


def test_longest_tiles_are_laid_first():
    import numpy as np

    item, text = np.array([1, 2, 3, 4, 5, 6, 7, 8]), np.array([1, 2, 3, 9, 2, 3, 4, 5, 6, 9, 7, 8])
    assert decontamination.tile(item, text, 3) == 5
    assert decontamination.tile(item, text, 2) == 7


def test_items_shorter_than_a_seed(spark):
    items = ["Who wrote Faust?", "Why", "水の沸点は何度ですか", "?!", "น้ำเดือดที่กี่องศา"]
    texts = ["who wrote faust", "So, WHO wrote: Faust? Goethe.", "who wrote the faust", "问：水の沸点は何度ですか。百度", "why not",
             "水の点", "น้ำเดือดที่กี่องศาเซลเซียส"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in benchmark_passages(table, bench).collect()}
    assert found == {(0, 0), (1, 0), (3, 2), (4, 1), (6, 4)}
