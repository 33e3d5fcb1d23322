from clickmill.operators.lookups import BROADCAST_BYTES_SETTING, Lookup


def test_lookup_with_few_wide_rows_is_not_broadcast_above_byte_threshold(spark):
    df = spark.range(40).selectExpr("id", "id % 4 AS key")
    lookup_df = spark.range(3).selectExpr(
        "id AS key", "transform(sequence(1, 5000), x -> xxhash64(x, id)) AS items"
    )
    assert Lookup.prepare(df, lookup_df, ["key"]).is_hot is None
    spark.conf.set(BROADCAST_BYTES_SETTING, "50000")
    try:
        lookup = Lookup.prepare(df, lookup_df, ["key"])
    finally:
        spark.conf.unset(BROADCAST_BYTES_SETTING)
    assert lookup.is_hot is not None
    assert lookup.attach(df, ["id"]).where("size(items) = 5000").count() == 30
