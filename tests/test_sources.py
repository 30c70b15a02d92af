"""CSV export round trip and the awkward-file cases."""

from __future__ import annotations

import os
import tempfile

from textlens.sources.csv import read_posts_csv, write_posts_csv

AWKWARD = ',statement,status\n0,"a, ""b""\nc",X\n1,,X\n2,NA,Y\n3,"",Y\n4,  pad  ,Y\n5,"back\\",Y\n'


def test_awkward_csv(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    path = os.path.join(folder, "posts.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write(AWKWARD)
    rows = {r.post_id: (r.statement, r.status) for r in read_posts_csv(spark, path).collect()}
    assert len(rows) == 6
    assert rows[0] == ('a, "b"\nc', "X")
    assert rows[1][0] is None and rows[2][0] is None and rows[3][0] is None
    assert rows[4] == ("pad", "Y")
    assert rows[5] == ("back\\", "Y")


def test_round_trip_keeps_text(spark):
    # Invented texts covering quotes, separators, line breaks, tabs and Unicode.
    data = [(1, 'he said "hi", then\nleft', "Normal"), (2, None, None), (3, "\tcafé NA ", "NA"),
            (4, "", "Stress"), (5, "ends with \\", "Bipolar"), (6, "NA", "Anxiety")]
    posts = spark.createDataFrame(data, "post_id bigint, statement string, status string")
    target = os.path.join(tempfile.mkdtemp(prefix="csv-"), "export")
    write_posts_csv(posts, target)
    with open([os.path.join(target, f) for f in os.listdir(target) if f.endswith(".csv")][0],
              encoding="utf-8") as f:
        assert f.readline() == ",statement,status\n"
    got = {r.post_id: (r.statement, r.status) for r in read_posts_csv(spark, target).collect()}
    assert got == {1: ('he said "hi", then\nleft', "Normal"), 2: (None, None),
                   3: ("café NA", None), 4: (None, "Stress"), 5: ("ends with \\", "Bipolar"),
                   6: (None, "Anxiety")}


def test_blanks_before_a_final_newline_stay(spark, tmp_path):
    (tmp_path / "posts.csv").write_text('"",statement,status\n1,"  hello  \n",Normal\n')
    assert read_posts_csv(spark, str(tmp_path)).first()["statement"] == "hello  \n"


def test_export_starts_new_files(spark, tmp_path):
    posts = spark.range(25).selectExpr("id AS post_id", "concat('line\n', id) AS statement", "'x' AS status").coalesce(1)
    write_posts_csv(posts, str(tmp_path / "export"), posts_per_file=10)
    assert len(list((tmp_path / "export").glob("*.csv"))) == 3
    assert {tuple(r) for r in read_posts_csv(spark, str(tmp_path / "export")).collect()} == {
        (i, f"line\n{i}", "x") for i in range(25)}
