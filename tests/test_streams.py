import datetime as dt
from decimal import Decimal
from tessera.streaming.intake import INTAKE_SCHEMA, IntakeState, intake_table_stream, run_intake_stream

LINE = "order_detail_id long, order_id long, product_id long, quantity int"


def _intake(spark, rows):
    return spark.createDataFrame(rows, INTAKE_SCHEMA)


def test_intake_stream_processes_each_document_once(spark, tmp_path):
    h = dt.datetime(2025, 1, 1, 9)
    later = dt.datetime(2025, 1, 1, 11)
    # invented intake files for the test
    first = [("in/a1", "Acme.030624.040624.xml", 3, h, b"abc"),
             ("in/a2", "Acme.040624.030624.csv", 3, h, b"xyz"),
             ("in/b1", "Bolt.010124.010124.json", 2, h, b"{}")]
    second = [("in/a3", "Acme.030624.050624.xml", 4, later, b"abcd"),   # same target as in/a1
              ("in/c1", "Cog.050524.060524.csv", 1, later, b"1")]
    feed = tmp_path / "intake"
    _intake(spark, first).write.parquet(str(feed / "intake_files_0.parquet"))
    state = IntakeState(spark, str(tmp_path / "out"))
    run_intake_stream(spark, intake_table_stream(spark, str(feed), glob="*.parquet"), state)
    _intake(spark, second).write.parquet(str(feed / "intake_files_1.parquet"))
    run_intake_stream(spark, intake_table_stream(spark, str(feed), glob="*.parquet"), state)
    run_intake_stream(spark, intake_table_stream(spark, str(feed), glob="*.parquet"), state)
    outcomes = {r["path"]: (r["outcome"], r["target"]) for r in state.outcomes().collect()}
    assert outcomes == {
        "in/a1": ("stored", "030624/xml/Acme"),
        "in/a2": ("first_after_last", None),
        "in/b1": ("stored", "010124/json/Bolt"),
        "in/a3": ("duplicate_target", "030624/xml/Acme"),
        "in/c1": ("stored", "050524/csv/Cog"),
    }
    stored = state.stored().collect()
    assert sorted((r["first_day"], r["ext"], r["customer"], bytes(r["content"])) for r in stored) == [
        ("010124", "json", "Bolt", b"{}"), ("030624", "xml", "Acme", b"abc"), ("050524", "csv", "Cog", b"1")]
    assert all(r["ok"] for r in state.audit().collect())
