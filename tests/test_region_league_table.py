from examlens.operators.rankings import region_league_table
from examlens.schema import fact_schema


def test_hand_checked_positions(spark):
    def row(department, score, year=2020):
        return tuple({"department": department, "score_global": score, "year": year}.get(f.name) for f in fact_schema().fields)

    facts = spark.createDataFrame(
        [row("A1", 100.0), row("A2", 140.0), row("B", 120.0), row("B", None), row("C", 150.0), row("D", None), row("b", 300.0),
         row("B", 90.0, None)], fact_schema())
    regions = spark.createDataFrame([("A1", "Sur"), ("A2", "Sur"), ("B", "Norte"), ("C", "Este"), ("D", "Oeste")], "department string, region string")
    got = {r.region: r for r in region_league_table(facts, regions).where("metric = 'score_global'").collect()}
    assert {k: (r.position, r.mean, r.n) for k, r in got.items()} == {
        "Este": (1, 150.0, 1), "Norte": (2, 120.0, 2), "Sur": (3, 120.0, 2), "Oeste": (4, None, 1)}
    assert round(got["Sur"].ci_high - got["Sur"].mean, 6) == round(1.96 * 800**0.5 / 2**0.5, 6)
    assert got["Norte"].ci_low is None
