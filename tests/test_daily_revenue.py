import pytest
from pyspark.sql import functions as F

from tessera.plans import visits
from tessera.streaming.daily_revenue import DailyRevenue, daily_revenue_stream, run_daily_revenue_stream, visit_stream


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def expected(spark, folder):
    clean = visits.clean_visits(spark.read.parquet(f"{folder}/visit_log.parquet"))
    money = F.coalesce("food_bill", F.lit(0)) + F.coalesce("alcohol_bill", F.lit(0))
    return clean.where(visits.reject_reason(clean).isNull()).groupBy("restaurant", "visit_date").agg(
        F.count("*"), F.sum(F.coalesce("party_size", F.lit(1))), F.sum(money).cast("decimal(29,4)"))


def test_totals_equal_those_of_one_batch(spark, odd):
    assert rows(daily_revenue_stream(spark, odd)) == rows(expected(spark, odd))


def test_any_split_restart_and_replay_gives_the_same_totals(spark, odd, tmp_path):
    log = spark.read.parquet(f"{odd}/visit_log.parquet").where("visit_id % 7 = 0")
    parts = log.randomSplit([1.0] * 4, 3)
    feed, whole = tmp_path / "feed", tmp_path / "whole"
    log.write.parquet(str(whole / "visit_log.parquet"))
    job = DailyRevenue(spark, str(tmp_path / "out"))
    job.state.merge_every = 2

    def arrive(name, lines):
        lines.coalesce(1).write.parquet(str(feed / name))

    def run(process=None):
        again = DailyRevenue(spark, job.out)  # as after a restart
        again.state.merge_every = 2
        again.process = process or again.process
        stream = spark.readStream.schema(visits.RAW_SCHEMA).option("recursiveFileLookup", "true").option("maxFilesPerTrigger", 1).parquet(str(feed))
        run_daily_revenue_stream(stream, again)

    arrive("0", parts[0])
    arrive("1", parts[1])
    run()
    arrive("2", parts[2].union(parts[0]))  # all of the first part comes again

    def stops(lines, batch):  # after the totals are written, but before the stream notes it
        DailyRevenue.process(job, lines, batch)
        raise RuntimeError("stopped")

    with pytest.raises(Exception, match="stopped"):
        run(stops)
    arrive("3", parts[3].union(parts[1]))
    run()
    run()
    assert rows(job.totals()) == rows(expected(spark, str(whole)))
    clean = visits.clean_visits(log)
    assert rows(job.rejected().select("visit_id", "reason")) == rows(visits.rejected_visits(clean).select("visit_id", "reason"))
