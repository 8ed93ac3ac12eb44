from decimal import Decimal

from pyspark.sql import functions as F

from tessera.plans import visits as v

COLS = v.RAW_COLUMNS


def _raw(spark, rows):
    full = []
    for r in rows:
        base = dict.fromkeys(COLS[1:], None)
        base.update(loyalty_member="FALSE", ordered_alcohol="no", alcohol_bill="0", restaurant="Grill",
                    meal_type="Lunch", payment_method="Cash", visit_date="5/9/18", food_bill="10.00")
        base.update(r)
        full.append((base.pop("visit_id"), *[base[c] for c in COLS[1:]]))
    return spark.createDataFrame(full, v.RAW_SCHEMA)


def test_defaults_unknown_members_and_own_bills(spark, tmp_path):
    # invented visits for the test
    raw = _raw(spark, [
        {"visit_id": 1, "party_size": "99", "wait_time": "-3", "server_name": "N/A",
         "start_date_hired": "0000-00-00", "food_bill": "20.00"},
        {"visit_id": 2, "restaurant": "Cafe", "customer_name": "Ann Lee", "loyalty_member": "TRUE",
         "server_emp_id": "7", "server_name": "Lee, Bo", "food_bill": "30.00", "ordered_alcohol": "YES",
         "alcohol_bill": "5.1234"},
        {"visit_id": 2, "restaurant": "Cafe", "customer_name": "Ann Lee", "loyalty_member": "TRUE",
         "server_emp_id": "7", "server_name": "Lee, Bo", "food_bill": "30.00", "ordered_alcohol": "YES",
         "alcohol_bill": "5.1234"},
        {"visit_id": 3, "visit_date": "31/31/18"},
    ])
    clean = v.clean_visits(raw)
    tables = v.all_tables(clean, str(tmp_path / "t"))
    visits = {r["visit_id"]: r for r in tables["visit"].collect()}
    assert set(visits) == {1, 2}
    assert (visits[1]["party_size"], visits[1]["wait_time"], visits[1]["customer_id"], visits[1]["server_id"]) == (1, 0, 1, 1)
    assert (visits[2]["customer_id"], visits[2]["server_id"]) == (2, 2)
    bills = {r["billing_id"]: r["food_bill"] for r in tables["billing"].collect()}
    assert bills == {1: Decimal("20.0000"), 2: Decimal("30.0000")}
    assert [(r["visit_id"], r["reason"]) for r in tables["rejected"].collect()] == [(3, "missing_date")]
    assert all(r["ok"] for r in v.reconcile_counts_frame(clean, tables).collect())
    assert all(r["ok"] for r in v.reconcile_sums_frame(clean, tables).collect())
    assert all(r["ok"] for r in v.table_counts_frame(clean, tables).collect())
    rules = {(r["visit_id"], r["rule"]) for r in v.check_rows_frame(raw, clean).collect()}
    assert {(1, "wait_negative"), (1, "party_size_unknown"), (3, "visit_date_null")} <= rules


def test_load_job_writes_reconciled_tables(spark, tmp_path):
    raw = _raw(spark, [{"visit_id": i, "restaurant": f"R{i % 3}", "customer_name": f"C{i % 4}" if i % 2 else None}
                       for i in range(1, 40)])
    out = v.visit_log_load_job(spark, raw, str(tmp_path / "load"))
    assert out.count() == 39
    assert out.agg(F.sum("food_bill")).first()[0] == Decimal("390.0000")
    again = v.visit_log_load_job(spark, raw, str(tmp_path / "load2"))
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, out.collect()))


def test_appended_visits_continue_ids_and_skip_zero_alcohol(spark):
    base = spark.createDataFrame([(40,), (41,)], "visit_id long")
    requests = spark.createDataFrame(
        [(77, 1, 1, Decimal("0.0000")), (70, 2, 1, Decimal("5.0000"))],
        "visit_id long, customer_id long, restaurant_id long, alcohol_bill decimal(19,4)")
    rows = {r["visit_id"]: (r["new_visit_id"], r["alcohol_row"])
            for r in v.store_visit_rows(requests, base).collect()}
    assert rows == {70: (42, True), 77: (43, False)}


def test_dependencies_report_a_second_spelling(spark):
    # invented server rows for the test
    raw = _raw(spark, [
        {"visit_id": 1, "server_emp_id": "7", "server_name": "Lee, Bo"},
        {"visit_id": 2, "server_emp_id": "7", "server_name": "Lee, B."},
        {"visit_id": 3, "server_emp_id": "8", "server_name": "Ray, Al"},
        {"visit_id": 4, "server_emp_id": "8", "server_name": "Ray, Al"},
    ])
    rows = v.check_dependencies_frame(raw, v.clean_visits(raw)).collect()
    assert [(r["dependency"], r["determinant"], r["variants"]) for r in rows] == [("server", "7", 2)]


def test_latest_visit_names_its_server_as_first_spelled(spark):
    # invented visits for the test
    raw = _raw(spark, [
        {"visit_id": 1, "server_emp_id": "7", "server_name": "Lee, Bo", "visit_date": None},
        {"visit_id": 8, "server_emp_id": "7", "server_name": "Lee, B.", "customer_name": "Ann Lee", "alcohol_bill": None},
        {"visit_id": 9, "server_emp_id": "7", "meal_type": None},
    ])
    clean = v.clean_visits(raw)
    row = v.latest_visit_frame(clean).first()
    assert (row["visit_id"], row["server_name"], row["customer_name"], row["alcohol_bill"]) == (8, "Lee, Bo", "Ann Lee", 0)
    row = v.latest_visit_frame(clean.where("visit_id = 8").withColumns({c: F.lit(None).cast("string") for c in ("customer_name", "server_emp_id")})).first()
    assert (row["server_name"], row["customer_name"]) == ("Unknown", "Unknown")
