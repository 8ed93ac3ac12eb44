import datetime as dt

from tessera.plans.documents import DocumentStore, audit_frame, choose_targets, store_documents_frame, with_fields
from tessera.sources.files import read_files
from tessera.streaming.intake import IntakeState

T0 = dt.datetime(2025, 1, 1)


def _intake(spark, names, sizes=None):
    rows = [(f"in/{i}/{n}", n, (sizes or {}).get(n, 3), T0, b"abc"[: (sizes or {}).get(n, 3)])
            for i, n in enumerate(names)]
    return spark.createDataFrame(rows, "path string, file_name string, size long, modified_at timestamp_ntz, "
                                       "content binary")


def test_name_checks_report_the_first_failure(spark):
    cases = {
        "Acme.030624.040624.xml": "valid",
        "Acme.030624.030624.csv": "valid",
        "Acme.Ltd.030624.040624.xml": "wrong_parts",
        "Acme.030624040624.xml": "wrong_parts",
        "Acme_030624_040624.csv": "wrong_parts",
        "Acme..030624.xml": "wrong_parts",
        "Acme.030624.040624.doc": "bad_extension",
        "Acme.030624.040624.XML": "bad_extension",
        "Acme.0306.040624.json": "bad_date",
        "Acme.000000.040624.json": "bad_date",
        "Acme.030624.040624\n.json": "bad_date",
        "Acme.310224.040624.json": "bad_date",
        "Acme.040624.030624.csv": "first_after_last",
        "_Acme.030624.040624.xml": "hidden",
        ".Acme.030624.040624.xml": "hidden",
        "Empty.030624.040624.xml": "empty",
    }
    df = with_fields(_intake(spark, list(cases), sizes={"Empty.030624.040624.xml": 0}))
    got = {r["file_name"]: r["status"] for r in df.collect()}
    assert got == cases
    valid = {r["file_name"]: r["target"] for r in df.collect() if r["status"] == "valid"}
    assert valid["Acme.030624.040624.xml"] == "030624/xml/Acme"


def test_store_keeps_one_document_per_target_and_audits(spark, tmp_path):
    names = ["Acme.030624.040624.xml", "Acme.030624.050624.xml", "Bolt.010124.010124.csv", "bad.name"]
    intake = _intake(spark, names)
    store = DocumentStore(spark, str(tmp_path / "store")).reset()
    outcomes = store_documents_frame(intake, store, str(tmp_path / "rejects")).collect()
    got = {r["path"].split("/")[-1]: r["outcome"] for r in outcomes}
    assert got == {"Acme.030624.040624.xml": "stored", "Acme.030624.050624.xml": "duplicate_target",
                   "Bolt.010124.010124.csv": "stored", "bad.name": "wrong_parts"}
    stored = store.read()
    assert sorted(r["first_day"] for r in stored.collect()) == ["010124", "030624"]
    audit = audit_frame(spark.createDataFrame(outcomes), intake, stored).collect()
    assert len(audit) == 2 and all(r["ok"] for r in audit)
    assert store.reset().read().count() == 0
    assert stored.count() == 2  # an earlier generation is left as it was


def test_folder_scan_reads_names_sizes_and_bytes(spark, tmp_path):
    folder = tmp_path / "drop"
    (folder / "sub").mkdir(parents=True)
    (folder / "Acme.030624.040624.xml").write_bytes(b"<a/>")
    (folder / "sub" / "Bolt.010124.010124.csv").write_bytes(b"x,y\n")
    rows = {r["file_name"]: (r["size"], bytes(r["content"])) for r in read_files(spark, str(folder)).collect()}
    assert rows == {"Acme.030624.040624.xml": (4, b"<a/>"), "Bolt.010124.010124.csv": (4, b"x,y\n")}


def test_content_takes_no_part_in_decisions(spark, tmp_path, capsys):
    _intake(spark, ["Acme.030624.040624.xml"]).write.parquet(str(tmp_path / "intake"))
    intake = spark.read.parquet(str(tmp_path / "intake"))
    state = IntakeState(spark, str(tmp_path / "state"))
    for decided in (choose_targets(with_fields(intake.drop("content")), ["file_name", "path"]), state.decide(intake, 0)):
        capsys.readouterr()
        decided.explain(mode="formatted")
        plan = capsys.readouterr().out
        assert "file_name:string" in plan and "content:binary" not in plan and "content#" not in plan
