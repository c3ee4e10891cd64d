"""Delivered score files: line rules, replaced files, and totals that don't depend on batches or stops."""

from __future__ import annotations

import datetime as dt

import pytest

from moodtide.operators.deliveries import HEADER, delivery_report, read_lines
from moodtide.streaming import score_files

# Made-up deliveries.  "b" is sent three times: the second corrects it, the third holds only the header.
T1, T2, T3, T4 = (f"2023-03-04 12:00:0{k}+00:00" for k in (1, 2, 3, 4))
DELIVERIES = [
    (1, "a", f"{HEADER}\r\n{T1},good,0.5,ABC\r\n{T1},good,0.5,ABC\r\n\r\n{T2},,,ABC\r"),
    (2, "b", f"{HEADER}\n{T1},bad,-1,ABC\n{T3},bad,2,ABC\nno line\n"),
    (3, "c", f'{T2},"a,b",1,ABC\n{T2},x,1.,ABC\n{T2},x,+1,ABC\nyesterday,x,1,ABC\n{T2},x,-0.375,ABC,\n{T2},x, 1,ABC\n{T2},x,1,\r\r'),
    (4, "b", f"{T1},bad,-0.25,ABC\n{T2},x,y,ABC"),
    (5, "d", ""),
    (6, "b", HEADER),
    (7, "e", f"2023-03-04T12:00:03Z,late,0.125,ABC\n{T3} ,x,1,A\n{T4},,,\n"),
]


def frame(spark, rows):
    return spark.createDataFrame([(k, name, dt.datetime(2023, 3, 5), text) for k, name, text in rows], score_files.FILES)


def test_report_counts_lines_of_every_delivery(spark):
    found = sorted(map(tuple, delivery_report(frame(spark, DELIVERIES)).collect()))
    assert found == [(1, "a", 3, 0, False), (2, "b", 2, 1, True), (3, "c", 1, 6, False), (4, "b", 1, 1, True),
                     (5, "d", 0, 0, False), (6, "b", 0, 0, False), (7, "e", 3, 0, False)]


def test_null_content_has_no_lines(spark):
    files = frame(spark, [(1, "a", None)])
    assert [tuple(r) for r in read_lines(files).collect()] == [("a", 1, None, None, None)]
    assert [tuple(r) for r in delivery_report(files).collect()] == [(1, "a", 0, 0, False)]


@pytest.mark.parametrize("parts", [[DELIVERIES], [[row] for row in DELIVERIES], [DELIVERIES[::-1][:4], DELIVERIES[::-1][4:]]],
                         ids=["one batch", "a batch each", "newest first"])
def test_totals_of_the_newest_files(spark, tmp_path, parts):
    source, changes, out, first, second = (f"{tmp_path}/{name}" for name in ("in", "changes", "out", "first", "second"))
    for part in parts:  # both streams stop after each delivery
        frame(spark, part).write.mode("append").parquet(source)
        score_files.run_file_changes(score_files.read_files_stream(spark, source, 100), changes, first).awaitTermination()
        score_files.run_corrected_sums(spark, changes, out, second).awaitTermination()
    at = lambda second: dt.datetime(2023, 3, 4, 12, 0, second)
    assert sorted(map(tuple, score_files.read_corrected_sums(spark, out).collect())) == [
        (at(1), 1.0, 2), (at(2), 1.0, 2), (at(3), 1.125, 2), (at(4), None, 1)]
    broken = [r.file_id for r in score_files.read_broken_lines(spark, changes).collect()]
    assert sorted(broken) == [2, 3, 3, 3, 3, 3, 3, 4]
