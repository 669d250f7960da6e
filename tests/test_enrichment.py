"""Built/vacant and road-access rules on hand-built plots and features."""

import json

import pytest

from small_tables import T0, infra_row, plot_row, square
from landspark.plans import enrichment, hull

S = 0.001  # plot side in degrees (about 100 m)


def _line(*pts):
    return json.dumps({"type": "LineString", "coordinates": [list(p) for p in pts]})


def _point(x, y):
    return json.dumps({"type": "Point", "coordinates": [x, y]})


@pytest.fixture
def town(tables):
    plots = [
        plot_row(1, square(72.5, 23.5, S, hole=(72.5004, 23.5004, 0.0002))),  # building only inside its hole
        plot_row(2, square(72.5 + S, 23.5, S)),  # touched from outside by building 11
        plot_row(3, square(72.5 + 2 * S, 23.5, S)),  # a point building on its corner
        plot_row(4, square(72.5 + 3 * S, 23.5, S)),  # vacant, long road through it
        plot_row(5, None),  # no geometry
        plot_row(6, square(72.5, 23.5, S), scheme=2),  # scheme without features
    ]
    infra = [
        infra_row(10, square(72.50045, 23.50045, 0.0001), building="yes"),
        infra_row(11, square(72.5 + 2 * S - 0.0001 + 0.0001, 23.5002, 0.0001), building="house"),
        infra_row(12, _point(72.5 + 2 * S, 23.5), building="yes"),  # the corner shared by plots 2 and 3
        infra_row(13, _line((72.5 + 3 * S - 0.0002, 23.5005), (72.5 + 4 * S + 0.0002, 23.5005)), highway="residential"),
        # an older fetch of feature 13 with another tag: only the latest version counts
        infra_row(13, _line((72.5, 23.5), (72.6, 23.6)), highway="track", fetched=T0.replace(year=2020)),
        infra_row(14, None, building="yes"),
    ]
    return tables(plots=plots, infra_features=infra)


def test_building_counts_touch_hole_and_point(spark, town):
    got = {r.plot_id: r.building_count for r in enrichment.building_counts(spark, town).collect()}
    # building 11 starts on the edge between plots 2 and 3
    assert got[1] == 0
    assert got[5] == 0
    assert got[4] == 0
    assert got[3] >= 1
    pairs = {(r.plot_id, r.feature_id) for r in enrichment.building_plot_pairs(spark, town).collect()}
    assert (3, 12) in pairs and (2, 12) in pairs  # a shared corner touches both
    assert (2, 11) in pairs and (3, 11) in pairs
    assert not any(p == 1 for p, _ in pairs)


def test_enrichment_rules_and_unknown_scheme(spark, town):
    got = {r.plot_id: r for r in enrichment.plot_enrichment(spark, town).collect()}
    assert got[4].plot_status == "Vacant" and got[4].road_anomaly == "Extra/Unplanned Road"
    assert got[4].road_length_m == pytest.approx(102.3, rel=0.02)
    assert got[2].plot_status == "Built" and got[2].road_anomaly == "Missing Road Access"
    assert (got[5].building_count, got[5].is_built, got[5].plot_status, got[5].road_length_m, got[5].road_anomaly) == (
        0, False, "Vacant", 0.0, "Adequate")
    six = got[6]
    assert (six.plot_status, six.road_anomaly, six.building_count, six.is_built, six.road_length_m) == (
        "Unknown", "Unknown", None, None, None)
    summary = {r.scheme_id: r for r in enrichment.enrichment_summary(spark, town).collect()}
    assert summary[2].built is None and summary[2].n_plots == 1
    assert summary[1].n_plots == 5 and summary[1].extra_road == 1


def test_a_feature_of_two_schemes_counts_in_each(spark, tables):
    plots = [plot_row(i, square(72.5, 23.5, S), scheme=i) for i in (1, 2)]
    inside, road = square(72.5003, 23.5003, 0.0002), _line((72.4, 23.5005), (72.6, 23.5005))
    infra = [infra_row(7, inside, scheme=i, building="yes") for i in (1, 2)]
    infra += [infra_row(8, road, scheme=i, highway="service") for i in (1, 2)]
    got = {r.plot_id: r for r in enrichment.plot_enrichment(spark, tables(plots=plots, infra_features=infra)).collect()}
    assert [got[i].building_count for i in (1, 2)] == [1, 1]
    assert got[1].road_length_m == pytest.approx(102.3, rel=0.02) == got[2].road_length_m


def test_road_along_boundary_counts_once(spark, tables):
    d = tables(
        plots=[plot_row(1, square(72.5, 23.5, S))],
        infra_features=[infra_row(20, _line((72.5, 23.5), (72.5 + S, 23.5)), highway="service"),
                        infra_row(21, _line((72.5, 23.5), (72.5 + S, 23.5)), highway="service")],
    )
    clips = {r.feature_id: r.clip_m for r in enrichment.road_clip_pairs(spark, d).collect()}
    assert set(clips) == {20, 21} and clips[20] == pytest.approx(clips[21]) and clips[20] == pytest.approx(102.3, rel=0.02)


def test_unknown_kind_is_rejected(spark, town):
    with pytest.raises(ValueError):
        hull.infra_by_kind(spark, town, kind="parks")
