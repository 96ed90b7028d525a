"""Physical plans: cleaning is one scan and one filter; partitions are pruned."""

from datasieve import contracts as C
from datasieve.operators import cleaning
from datasieve.plans import cleaning as jobs
from datasieve.sources.sinks import write_parquet


def plan_of(df) -> str:
    """The executed plan; for an adaptive plan, its final part only."""
    text = df._jdf.queryExecution().executedPlan().toString()
    return text.split("== Initial Plan ==")[0]


def test_cleaner_has_one_scan_no_exchange_no_python(spark, sf001):
    for name in ["clean_customers", "clean_orders", "clean_order_items", "clean_payments",
                 "clean_reviews", "clean_products", "clean_sellers", "clean_geolocation"]:
        df = getattr(jobs, name)(spark, sf001)
        df.collect()
        plan = plan_of(df)
        assert plan.count("FileScan") == 1, plan
        assert "Exchange" not in plan
        assert "Python" not in plan and "ArrowEval" not in plan
        assert "WholeStageCodegen" in plan or "*(" in plan


def test_filter_pushes_null_checks_and_prunes_columns(spark, sf001):
    df = jobs.monthly_valid_orders(spark, sf001)
    df.collect()
    plan = plan_of(df)
    assert "PushedFilters: [IsNotNull(order_id)" in plan
    assert plan.count("Exchange") == 1


def test_partition_pruning_on_published_data(spark, sf001, scratch):
    raw = jobs.clean_payments(spark, sf001)
    write_parquet(raw, f"{scratch}/payments", "payment_type")
    back = spark.read.parquet(f"{scratch}/payments").where("payment_type = 'boleto'")
    back.collect()
    plan = plan_of(back)
    assert "PartitionFilters: [isnotnull(payment_type" in plan
    assert back.count() == raw.where("payment_type = 'boleto'").count()


def test_rule_report_is_one_pass_per_table(spark, sf001):
    from datasieve.operators.verdicts import rule_report
    from datasieve.sources.tables import read_contract_table
    df = rule_report(read_contract_table(spark, sf001, C.ORDERS), C.ORDERS)
    rows = df.collect()
    assert len(rows) == len(C.ORDERS.checks)
    assert plan_of(df).count("FileScan") == 1
    assert all(r["valid"] + r["invalid"] + r["null_skipped"] == r["total"] for r in rows)


def test_cleaning_single_filter(spark, sf001):
    from datasieve.sources.tables import read_contract_table
    df = cleaning.clean(read_contract_table(spark, sf001, C.ORDER_ITEMS), C.ORDER_ITEMS)
    df.collect()
    import re
    assert len(re.findall(r"(?m)^[\s+\-*()0-9:]*Filter \(", plan_of(df))) == 1


def test_cascade_runs_the_order_rules_once(spark, sf001):
    from datasieve.plans.reports import cascade_frames

    counts, kept = cascade_frames(spark, sf001)
    for df in [counts, *kept.values()]:
        assert not [f for f in df.inputFiles() if "shop_orders" in f]
