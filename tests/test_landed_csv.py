"""Outside CSV files become landed lines that the loading jobs take."""

from featurelab.operators.ingest import land_csv
from featurelab.plans import landing
from featurelab.sources.tables import table_path


def test_csv_files_are_numbered_through_and_loaded(spark, tmp_path):
    """Made-up lines; the first file is read in several pieces."""
    header = "Querylength,this.fileExtLen,sub-Directory_LongestWordLength,URL_Type_obf_Type"
    classes = ["benign", "phishing", "spam"]
    feed = tmp_path / "feed"
    feed.mkdir()
    for name, n in (("a.csv", 900), ("b.csv", 3)):
        (feed / name).write_text("\n".join([header, *[f"{i},inf,,{classes[i % 3]}" for i in range(1, n + 1)]]) + "\n")
    tables = str(tmp_path / "tables")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        rows = land_csv(spark, str(feed), table_path(tables, "url_raw"))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert rows.columns == ["source_file", "line_no", "landed_at", "querylength", "fileextlen", "subdirectory_longestwordlength",
                            "url_type_obf_type"]
    assert sorted((r.source_file, r.line_no) for r in rows.collect()) == [("a.csv", i) for i in range(1, 901)] + [("b.csv", i) for i in (1, 2, 3)]
    assert rows.where("line_no != querylength").count() == 0

    land_csv(spark, str(feed / "b.csv"), table_path(tables, "url_raw"))
    got = {r.source_file: (r.landed, r.copies, r.rejected, r.loaded, r.infinite_cells) for r in landing.ingest_landed_files(spark, tables).collect()}
    assert got == {"a.csv": (900, 0, 300, 600, 600), "b.csv": (6, 3, 1, 2, 2)}
