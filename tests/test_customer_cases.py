"""What validating customers reports: counts, valid share and failures by column."""

from datasieve import contracts as C
from datasieve.operators.cleaning import validate

# Customers invented for these tests.
GOOD = {"customer_id": "0f" * 16, "customer_unique_id": "9c" * 16, "customer_zip_code_prefix": "04571",
        "customer_city": "campinas", "customer_state": "MG"}
KEYS = {"customer_id_invalid", "customer_unique_id_invalid", "customer_zip_code_invalid", "customer_state_invalid"}


def stats(spark, *changes, contract=C.CUSTOMERS_WITH_ZIP):
    schema = ", ".join(f"{c} string" for c in GOOD)
    rows = [tuple((GOOD | change).values()) for change in changes]
    good, bad, result = validate(spark.createDataFrame(rows, schema), contract)
    r = result.first()
    assert (good.count(), bad.count()) == (r["valid_rows"], r["invalid_rows"])
    return r


def test_valid_customers_have_no_failures(spark):
    r = stats(spark, {}, {"customer_state": "to"}, {"customer_city": None})
    assert (r["valid_rows"], r["valid_percentage"]) == (3, 100.0)
    assert r["validation_details"] == dict.fromkeys(KEYS, 0)


def test_each_column_counts_its_own_failures(spark):
    for column, value, key in (("customer_id", "0f0f", "customer_id_invalid"),
                               ("customer_id", None, "customer_id_invalid"),
                               ("customer_state", "ZZ", "customer_state_invalid"),
                               ("customer_zip_code_prefix", "4571", "customer_zip_code_invalid")):
        r = stats(spark, {column: value})
        assert (r["valid_rows"], r["invalid_rows"], r["valid_percentage"]) == (0, 1, 0.0)
        assert {k for k, n in r["validation_details"].items() if n} == {key}


def test_a_row_failing_twice_is_one_invalid_row(spark):
    r = stats(spark, {}, {}, {"customer_id": "-", "customer_state": "-"})
    assert (r["invalid_rows"], r["valid_percentage"]) == (1, 66.67)


def test_postal_codes_count_only_where_the_contract_checks_them(spark):
    assert stats(spark, {"customer_zip_code_prefix": "4571"}, contract=C.CUSTOMERS)["valid_rows"] == 1
