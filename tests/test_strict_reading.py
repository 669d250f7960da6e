"""Text after a geometry, padded CRS names, and schemes whose map features are all unreadable."""

import json

from landspark.plans import enrichment, infra
from small_tables import infra_row, plot_row, square

S = 0.001


def test_a_scheme_is_served_by_any_feature_with_a_geometry(spark, tables):
    d = tables(
        plots=[plot_row(i, square(72.5, 23.5, S), scheme=i) for i in (1, 2, 3)],
        infra_features=[
            infra_row(1, json.dumps({"type": "Polygon", "coordinates": "none"}), scheme=1, building="yes"),
            infra_row(2, None, scheme=2, building="yes"),
            infra_row(3, square(72.5, 23.5, S), scheme=3),  # neither building nor road
        ],
    )
    assert {r.plot_id: r.plot_status for r in enrichment.plot_enrichment(spark, d).collect()} == {1: "Vacant", 2: "Unknown", 3: "Unknown"}
