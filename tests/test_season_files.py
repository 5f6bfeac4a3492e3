"""Yearly CSV files with two layouts, an absent year and a broken line."""

from __future__ import annotations

import pytest
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from podium.sources.seasons import read_seasons

SCHEMA = StructType([StructField("id", LongType()), StructField("name", StringType()), StructField("age", DoubleType())])


def test_files_are_read_by_their_own_header(spark, tmp_path):
    """Made-up files; text keeps quotes, line breaks, spaces and the difference between null and empty."""
    (tmp_path / "2001.csv").write_text('id,name,age\n1,"a ""b"", c\nd",1.25\n2,,\n3,"",7\nbroken\n')
    (tmp_path / "2002.csv").write_text('age,extra,name,id\n0.1,x, é ,4\n')
    (tmp_path / "2004.csv").write_text('name,id\n5,6\n')
    found = read_seasons(spark, str(tmp_path), range(2001, 2006), SCHEMA, str(tmp_path / "parsed"))
    assert sorted(map(tuple, found.rows.collect())) == [
        (2001, 1, 'a "b", c\nd', 1.25), (2001, 2, None, None), (2001, 3, "", 7.0), (2002, 4, " é ", 0.1), (2004, 6, "5", None)
    ]
    assert [tuple(row) for row in found.broken.collect()] == [(2001, "broken")]
    assert sorted(map(tuple, found.report.collect())) == [(2001, 3, 1), (2002, 1, 0), (2003, None, None), (2004, 1, 0), (2005, None, None)]


def test_no_file_at_all_is_an_error(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="1990 to 1991"):
        read_seasons(spark, str(tmp_path), [1990, 1991], SCHEMA, str(tmp_path / "parsed"))
