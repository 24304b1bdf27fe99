"""Legacy files, reports, exports, the cascading name join and rule-based repairs on rows made up for the tests."""

from __future__ import annotations


from sitelens.plans import regional, stations

HEAD = "정류소번호,정류소명,주소,X좌표,Y좌표,비고\r\n"


def test_names_find_partners_by_tier(spark):
    names = ["가역", "나", "다(라)", "마(1)", "바", "사역(2)"]
    partners = ["가역", "가", "나역", "다 ", "마(9)", "마(2)", "사역"]
    frame = lambda rows: spark.createDataFrame([(x,) for x in rows], "station string")
    found = {r.station: (r.partner, r.tier) for r in stations.cascade_join(frame(names), frame(partners)).collect()}
    assert found == {"가역": ("가역", "exact"), "나": ("나역", "alias"), "다(라)": ("다 ", "base"), "마(1)": ("마(2)", "base"), "바": (None, None),
                     "사역(2)": ("사역", "base")}


def test_repairs_follow_their_order_and_keep_present_values(spark):
    names = [*regional.REGIONAL_COLUMNS, "daily_riders"]
    kind = "source string, source_id long, region_code long, lat double, lon double, " + ", ".join(f"{c} double" for c in names)
    rows = [
        ("a", 1, 100, 37.50, 127.0, 10.0, 1.0, 5.0, 7.0, None),  # ridership from the report
        ("a", 2, 110, 37.51, 127.0, None, None, 6.0, 7.0, 3.0),  # income by crosswalk, workers from region 100
        ("a", 3, 500, 37.52, 127.0, None, 2.0, None, None, 3.0),  # no donor region: the nearest sites
        ("a", 4, None, 37.53, 127.0, 9.0, None, 1.0, 1.0, 3.0),
    ]
    table = spark.createDataFrame(rows, kind)
    crosswalk = spark.createDataFrame([(110, 119)], "old_code long, new_code long")
    statistics = spark.createDataFrame([(119, 44.0, None)], "region_code long, avg_income double, workers long")
    riders = spark.createDataFrame([("a", 1, 12), ("a", 2, 99)], "source string, source_id long, daily_riders long")
    found = {r.source_id: r for r in regional.repair_frame(table, crosswalk, statistics, riders, knn=2).collect()}
    assert found[1].daily_riders == 12 and found[1].repaired == ["daily_riders:report"]
    assert (found[2].avg_income, found[2].workers, found[2].daily_riders) == (44.0, 1.0, 3.0)
    assert found[2].repaired == ["avg_income:crosswalk", "workers:donor"]
    assert (found[3].avg_income, found[3].living_population, found[3].land_price) == (26.0, 4.0, 4.0)  # means of 44 and 9, 6 and 1, 7 and 1, to even
    assert found[3].repaired == ["avg_income:nearest", "living_population:nearest", "land_price:nearest"]
    for row in rows:
        assert all(old is None or old == found[row[1]][c] for c, old in zip(names, row[5:]))
