from decimal import Decimal

from tessera.plans import visits
from tessera.sources.sql_frames import sql_over_frames


def test_visit_csv_keeps_text_and_quoted_commas(spark, tmp_path):
    header = ",".join(visits.RAW_COLUMNS)
    # an invented visit line for the test
    line = ('7,"Bread & Co",12,"Lee, Bo",1/2/15,,12.50,3/4/90,,5/9/18,9:05,Lunch,2,fm,-3,'
            '"Ann Lee",,,TRUE,10.00,0.15,0,Cash,yes,1.2345')
    path = tmp_path / "visits.csv"
    path.write_text(header + "\n" + line + "\n")
    raw = visits.read_visit_csv(spark, str(path))
    row = raw.first()
    assert row["restaurant"] == "Bread & Co" and row["server_name"] == "Lee, Bo"
    assert row["end_date_hired"] is None and row["wait_time"] == "-3"
    clean = visits.clean_visits(raw).first()
    assert clean["wait_time"] == 0 and clean["alcohol_bill"] == Decimal("1.2345")
    assert clean["visit_time"] == "09:05:00" and clean["ordered_alcohol"] is True


def test_sql_over_frames_binds_parameters(spark):
    people = spark.createDataFrame([(1, 30), (2, 60), (3, None)], "id int, age int")
    out = sql_over_frames(spark, "SELECT id FROM people WHERE age > :limit", {"people": people}, {"limit": 40})
    assert [r["id"] for r in out.collect()] == [2]
