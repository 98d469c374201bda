"""Tests for the shuffle volume of matrix factorisation."""

from offerloom.learning import factors
from offerloom.session import materialize
from tests.helpers import measure_shuffle_bytes


def test_iteration_shuffle_size_scales_with_entities_not_interactions(
    spark, monkeypatch
):
    shuffle_bytes = []

    def materialize_spy(df):
        shuffle_bytes.append(measure_shuffle_bytes(df))
        return materialize(df)

    monkeypatch.setattr(factors, "materialize", materialize_spy)
    interactions_df = spark.range(30_000, numPartitions=30).selectExpr(
        "id % 200 AS shopper",
        "(id % 200 + id DIV 200) % 150 AS listing",
        "1e0 AS strength",
    )
    shopper_factors_df, listing_factors_df = factors.factorize(
        interactions_df, "shopper", "listing", 1
    )
    assert (shopper_factors_df.count(), listing_factors_df.count()) == (200, 150)
    assert 0 < sum(shuffle_bytes) < 16 * 30_000
