"""Customer segments and review scoring on small made-up inputs."""

from __future__ import annotations

import math
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfwise.operators import cleaning, customers
from tests.rows import raw_lines


def test_recency_counts_whole_days(spark):
    raw = raw_lines(spark, [
        {"customer_id": "1", "invoice_date": "1/1/2024 18:00", "invoice_no": "1"},
        {"customer_id": "2", "invoice_date": "1/2/2024 9:00", "invoice_no": "2"},
        {"customer_id": "2", "invoice_date": "1/2/2024 9:00", "invoice_no": "3", "quantity": 2},
    ])
    rfm = {r.customer_id: r for r in customers.customer_rfm(cleaning.clean_transactions(raw)).collect()}
    assert rfm[1].recency == 1 and rfm[2].recency == 1 and rfm[2].frequency == 2


def test_scaling_has_zero_mean_and_unit_population_variance(spark):
    rfm = spark.createDataFrame(
        [(i, i % 5 + 1, i % 3 + 1, float(i * 10)) for i in range(1, 41)],
        "customer_id long, recency long, frequency long, monetary double",
    ).withColumn("monetary", F.col("monetary").cast("decimal(38,4)"))
    z = customers.scaled_rfm(rfm).toPandas()
    for c in ("z_recency", "z_frequency", "z_monetary"):
        assert abs(z[c].mean()) < 1e-12 and z[c].var(ddof=0) == pytest.approx(1.0)
    const = rfm.withColumn("recency", F.lit(3).cast("long"))
    assert set(customers.scaled_rfm(const).toPandas()["z_recency"]) == {0.0}


def _segmented(spark, rows):
    return spark.createDataFrame(rows, "customer_id long, recency long, frequency long, monetary double, segment int")


def test_persona_collision_leaves_no_vip(spark):
    # segment 0 leads on both spend and recency, so it is at risk and nobody is VIP
    rows = [(1, 90, 2, 900.0, 0), (2, 10, 9, 100.0, 1), (3, 20, 3, 200.0, 2), (4, 30, 1, 50.0, 3)]
    personas = {r.segment: r.persona for r in customers.segment_personas(_segmented(spark, rows)).collect()}
    assert personas == {0: "at_risk", 1: "loyal", 2: "occasional", 3: "occasional"}
    assert customers.vip_segment(customers.segment_personas(_segmented(spark, rows))).count() == 0


def test_vip_that_is_also_most_frequent_leaves_no_loyal(spark):
    rows = [(1, 10, 9, 900.0, 0), (2, 90, 2, 100.0, 1), (3, 20, 3, 200.0, 2)]
    personas = {r.segment: r.persona for r in customers.segment_personas(_segmented(spark, rows)).collect()}
    assert personas == {0: "vip", 1: "at_risk", 2: "occasional"}


def test_kmeans_recovers_planted_clusters_and_points_sit_nearest_their_centre(spark):
    rng = np.random.default_rng(3)
    centres = np.array([[-3, -3, -3], [3, 3, 3], [-3, 3, 0], [3, -3, 0]], dtype=float)
    points = [(int(i), *map(float, centres[i % 4] + rng.normal(0, 0.3, 3))) for i in range(200)]
    scaled = spark.createDataFrame(points, "customer_id long, z_recency double, z_frequency double, z_monetary double")
    model, pts = customers.fit_segments(scaled, 4, starts=3)
    seg = customers.assign_segments(model, pts)
    pdf = seg.toPandas().sort_values("customer_id")
    truth = pdf["customer_id"] % 4
    assert all(len(set(pdf.loc[truth == t, "segment"])) == 1 for t in range(4))
    cent = customers.segment_centroids(scaled, seg).toPandas().set_index("segment")
    z = scaled.toPandas().set_index("customer_id").loc[pdf["customer_id"]].to_numpy()
    c = cent[["c_recency", "c_frequency", "c_monetary"]].to_numpy()
    d = ((z[:, None, :] - c[None, :, :]) ** 2).sum(axis=2)
    assert (cent.index.to_numpy()[d.argmin(axis=1)] == pdf["segment"].to_numpy()).all()
    pts.unpersist()


LEX = [("good", "word", 1.9), ("bad", "word", -2.4), ("love", "word", 3.0), ("very", "booster", 0.293),
       ("slightly", "booster", -0.293), ("not", "negation", None), ("isn't", "negation", None)]


def _brute_force_score(text):
    """Brute-force rule application, written directly from the scoring rules."""
    if text is None:
        return 0.0
    lex = {t: (k, v) for t, k, v in LEX}
    toks = re.findall(r"(?:[^\W_]|')+", text)
    low = [t.lower() for t in toks]
    but = low.index("but") if "but" in low else -1
    has_lower = any(ch.islower() for ch in text)
    s = 0.0
    for i, t in enumerate(low):
        kind, v = lex.get(t, (None, None))
        if kind != "word":
            continue
        sign = math.copysign(1, v)
        ctx = low[max(0, i - 3):i]
        v = v + sign * sum(lex[c][1] for c in ctx if lex.get(c, (None,))[0] == "booster")
        letters = [ch for ch in toks[i] if ch.isalpha()]
        if len(letters) >= 2 and not any(ch.islower() for ch in toks[i]) and has_lower:
            v += sign * 0.733
        if any(lex.get(c, (None,))[0] == "negation" for c in ctx):
            v *= -0.74
        if but >= 0:
            v *= 0.5 if i < but else 1.5 if i > but else 1.0
        s += v
    if s != 0:
        s += math.copysign(1, s) * 0.292 * min(text.count("!"), 4)
    return s / math.sqrt(s * s + 15)


# made-up review texts exercising each rule
TEXTS = [
    "good", "not good", "very good", "VERY GOOD mug", "It is GOOD but the lid", "bad but I love it!!!",
    "slightly bad", "nothing here", None, "   ", "isn't very good!!!!!!", "GOOD", "Good good bad",
]


def test_centroid_costs_are_the_within_segment_sum_of_squares(spark, data_root):
    from shelfwise.plans import jobs, stages

    rfm = customers.customer_rfm(jobs.cleaned(spark, f"{data_root}/sf0.001")).checkpoint()
    seg = stages.customer_segments(rfm, 4)
    cent = customers.segment_centroids(seg.scaled, seg.assignment).toPandas().set_index("segment")
    z = seg.scaled.join(seg.assignment, "customer_id").toPandas()
    cols = ["z_recency", "z_frequency", "z_monetary"]
    for s, group in z.groupby("segment"):
        centre = group[cols].mean()
        assert cent.loc[s, "customers"] == len(group)
        assert cent.loc[s, "cost"] == pytest.approx(((group[cols] - centre) ** 2).to_numpy().sum(), rel=1e-9)
        assert list(cent.loc[s, ["c_recency", "c_frequency", "c_monetary"]]) == pytest.approx(list(centre), rel=1e-9)
