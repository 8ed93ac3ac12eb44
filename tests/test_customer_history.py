import datetime as dt

from compare import assert_same, duck_connection

from tessera.plans import customer_history as ch


def test_history_equals_reference(spark, odd):
    assert_same(ch.customer_history(spark, odd), duck_connection(odd), ch.CUSTOMER_HISTORY_SQL)


def test_late_repeated_and_idle_changes(spark):
    # customers and changes made up for the test
    def day(d):
        return dt.datetime(2024, 1, d)
    customers = spark.createDataFrame([(1, day(5), "a", "X", 1), (2, day(1), None, "X", 0)], "customer_id long, create_date timestamp_ntz, email string, country string, active tinyint")
    changes = spark.createDataFrame(
        [(4, 1, day(9), "b", "X", 1), (3, 1, day(9), "c", "X", 1), (4, 1, day(9), "b", "X", 1),  # one moment, and a redelivery
         (5, 1, day(7), "a", "X", 1), (6, 1, day(2), "z", "X", 1),  # changes nothing; before the customer was created
         (7, 2, day(3), None, "X", 0), (8, 9, day(3), "q", "X", 1)],  # nulls are equal; nobody has this id
        "change_id long, customer_id long, changed_at timestamp_ntz, email string, country string, active tinyint")
    got = ch.versions(customers, changes).select("customer_id", "valid_from", "valid_to", "email", "is_first").collect()
    assert sorted(map(tuple, got), key=lambda r: r[:2]) == [
        (1, day(2), day(5), "z", True), (1, day(5), day(9), "a", False), (1, day(9), None, "b", False), (2, day(1), None, None, True)]
