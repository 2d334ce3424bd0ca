import random

from pyspark.sql import functions as F

from examlens.llm import toxicity

MILD = "river stone garden evening water letter window market bread summer walking quiet paper light".split()
RUDE = ["blockhead", "nitwit"]  # made-up stand-ins for insults


def corpus(n, seed):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        words = [rnd.choice(MILD) for _ in range(rnd.randint(5, 300))]
        toxic = i % 6 == 0
        for _ in range(3 * toxic):
            words.insert(rnd.randrange(len(words)), rnd.choice(RUDE))
        rows.append((i, " ".join(words), int(toxic)))
    return rows


def test_held_out_accuracy(spark):
    rows = spark.createDataFrame(corpus(600, 3), "doc_id long, text string, toxic int")
    model = toxicity.train(rows.drop("toxic"), rows.drop("text").where("doc_id < 400"))
    scored = rows.where("doc_id >= 400").select("toxic", toxicity.toxicity(F.col("text"), model).alias("p")).collect()
    assert all((r.p >= 0.3) == bool(r.toxic) for r in scored)


def test_odd_rows(spark):
    rows = [*corpus(60, 1), (None, "nitwit", 1), (61, None, 0), (62, "", None), (63, "stone " * 50_000, 0), (63, "stone", 7)]
    docs = spark.createDataFrame([(a, b, "x") for a, b, _ in rows], "doc_id long, text string, toxic string")
    labels = spark.createDataFrame([(a, c) for a, _, c in rows], "doc_id long, toxic int")
    model = toxicity.train(docs, labels)
    scores = [r[0] for r in docs.select(toxicity.toxicity(F.col("text"), model)).collect()]
    assert len(scores) == len(rows) and all(0 <= s <= 1 for s in scores)
    assert scores[61] == scores[62]


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    for labels in ([], [(1, 1)]):
        model = toxicity.train(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))
        assert docs.select(toxicity.toxicity(F.col("text"), model)).collect()[0][0] < 1e-9
