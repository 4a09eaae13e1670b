"""Physical plans: the work stays in the JVM, filters reach the scan, top-1 and
top-k are reduced before their shuffles."""

from pyspark.sql import functions as F

from placetier.operators.directory import add_map_columns, tiered_directory
from placetier.plans import directory, history, lookups, reports


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_provider_map_plan(spark, sf0001):
    plan = plan_text(directory.run_provider_map(spark, sf0001))
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert python_node not in plan
    assert "partial_min" in plan
    assert "PushedFilters: [IsNotNull(run_date), EqualTo(run_date," in plan
    assert "ReadSchema: struct<provider_id:string,lat:double,lon:double,run_date:string>" in plan


def test_top_k_reports_limit_before_shuffle(spark, sf0001):
    plan = plan_text(reports.run_nearest_providers_by_category(spark, sf0001))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_search_parsing_has_no_python(spark, sf0001):
    for df in (lookups.run_parse_search_responses(spark, sf0001), lookups.run_search_hit_candidates(spark, sf0001)):
        plan = plan_text(df)
        assert "EvalPython" not in plan and "MapInPandas" not in plan


def test_tier_history_pre_aggregates(spark, sf0001):
    plan = plan_text(history.run_tier_history(spark, sf0001))
    assert "partial_min" in plan


def test_joins_split_a_hot_id(spark):
    low = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    }
    before = {k: spark.conf.get(k, None) for k in low}
    provider_id = F.when(F.col("id") % 10 < 4, "hot").otherwise(F.concat(F.lit("p"), F.col("id")))
    rows = spark.range(0, 60000, 1, 8).withColumn("provider_id", provider_id)
    text = F.sha2(F.col("id").cast("string"), 256)
    listed = rows.select("provider_id", *[text.alias(c) for c in ("display_name", "category", "website", "phone")], F.lit("d").alias("run_date"))
    ratings = rows.select(
        "provider_id", F.lit(4.0).alias("rating"), F.lit(40).cast("bigint").alias("reviews_count"), F.lit("s").alias("rating_source"),
        text.alias("places_id"), F.lit("2024-01-01").cast("date").alias("fetched_at"), F.lit("s").alias("source"), F.lit("d").alias("run_date"),
    )
    geo = rows.where("id % 10 >= 4 or id = 0").select(
        "provider_id", F.lit(45.0).alias("lat"), F.lit(-93.0).alias("lon"), F.lit(1.0).alias("distance_mi")
    )
    try:
        for k, v in low.items():
            spark.conf.set(k, v)
        df = add_map_columns(tiered_directory(listed, ratings, "d"), geo)
        assert df.where("tier = 'Gold' and within_35_miles").count() == 60000
        df.write.format("noop").mode("overwrite").save()
        assert len(df.collect()) == 60000
        assert plan_text(df).split("Initial Plan")[0].count("skew=true") == 2
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
