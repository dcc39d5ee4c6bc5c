"""Station values folded over the places they serve."""

from __future__ import annotations

import re

from farcast.operators.pivot import place_elements


def test_places_with_one_station_name_share_one_fold(spark, capsys):
    # Made-up readings of two stations called OAK, which serves two places.
    readings = spark.createDataFrame(
        [(1, "B", "20150101", "TMAX", "-999"), (2, "A", "20150101", "TMAX", "70"), (3, "A", "20150101", "PRCP", "5"), (4, "C", "20150102", "TAVG", "9")],
        "seq bigint, stn_id string, rec_date string, element string, value string",
    )
    matches = spark.createDataFrame(
        [(p, "OAK", s) for p in ("Ford", "Hill") for s in ("A", "B")] + [("Moor", "ELM", "C")], "place string, name string, stn_id string"
    )
    values = place_elements(readings, matches)
    found = sorted((r["place"], r["rec_date"], r["tavg"], r["tmax"], r["prcp"]) for r in values.collect())
    assert found == [("Ford", "20150101", None, None, 5.0), ("Hill", "20150101", None, None, 5.0), ("Moor", "20150102", 9.0, None, None)]
    values.explain()
    assert not re.search(r"keys=\[place#\d+, rec_date", capsys.readouterr().out)
