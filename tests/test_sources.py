"""Readers and writers: exact round trips and failure on malformed records."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from skein.sources import (
    PEOPLE_SCHEMA,
    read_delimited,
    read_item_titles,
    read_keyed_json,
    read_ratings,
    read_vertex_names,
    write_keyed_json,
    write_text,
)


def _write(path, text, encoding="utf-8"):
    with open(path, "wb") as f:
        f.write(text.encode(encoding))


def test_crlf_people_read_without_stray_carriage_return(spark, scratch):
    # Made-up people records for the test.
    _write(f"{scratch}/p.csv", "1,Ann,33,5\r\n2,Bo-Jo,,7\r\n3,D'Arcy,40,\r\n")
    got = [tuple(r) for r in read_delimited(spark, f"{scratch}/p.csv", PEOPLE_SCHEMA).orderBy("id").collect()]
    assert got == [(1, "Ann", 33, 5), (2, "Bo-Jo", None, 7), (3, "D'Arcy", 40, None)]


@pytest.mark.parametrize("bad", ["4,Short,20", "5,Long,20,3,9"])
def test_malformed_record_fails_the_read(spark, scratch, bad):
    _write(f"{scratch}/p.csv", f"1,Ann,33,5\n{bad}\n")
    with pytest.raises(Exception):
        read_delimited(spark, f"{scratch}/p.csv", PEOPLE_SCHEMA).collect()


def test_ratings_with_colons_and_tabs(spark, scratch):
    # Made-up rating records for the test.
    _write(f"{scratch}/r1.dat", "1::10::4.0::978300760\n2::11::::978300761\n")
    _write(f"{scratch}/r2.tsv", "1\t10\t4.0\t978300760\n")
    a = read_ratings(spark, f"{scratch}/r1.dat", sep="::").orderBy("user_id").collect()
    b = read_ratings(spark, f"{scratch}/r2.tsv", sep="\t").collect()
    assert [r.rating for r in a] == [4.0, None]
    instant = dt.datetime.fromtimestamp(978300760, dt.timezone.utc).replace(tzinfo=None)
    assert a[0].ts == instant and b[0] == a[0]


def test_titles_keep_two_fields_and_text_intact(spark, scratch):
    # A made-up catalogue with a Latin-1 accent, quotes, commas and a trailing space.
    text = '7|Café "Noir", The (1994) |01-Jan-1994||Drama,Noir\n8|Plain|||\n'
    _write(f"{scratch}/items.txt", text, "latin-1")
    got = read_item_titles(spark, f"{scratch}/items.txt", sep="|", encoding="ISO-8859-1").orderBy("item_id").collect()
    assert [tuple(r) for r in got] == [(7, 'Café "Noir", The (1994) '), (8, "Plain")]


def test_vertex_names_keep_name_exactly(spark, scratch):
    # Made-up vertex names for the test.
    _write(f"{scratch}/names.txt", '1 "A/B [C] "\n22 "D\'E"\n')
    got = sorted(tuple(r) for r in read_vertex_names(spark, f"{scratch}/names.txt").collect())
    assert got == [(1, "A/B [C] "), (22, "D'E")]


def test_keyed_json_round_trip(spark, scratch):
    # Made-up report rows for the test.
    rows = [("Tïtle \"q\"", None, 0.5, 3), ("x", "y\tz", 1.0000000000000002, 12)]
    df = spark.createDataFrame(rows, "title string, similar_title string, score double, n long")
    write_keyed_json(df, "title", ["similar_title", "score", "n"], f"{scratch}/report")
    back = read_keyed_json(spark, f"{scratch}/report", ("title", "string"), [("similar_title", "string"), ("score", "double"), ("n", "bigint")])
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(rows, key=repr)


def test_keyed_json_scalar_value(spark, scratch):
    df = spark.createDataFrame([(30, 1.5), (None, 2.0)], "age int, avg_friends double")
    write_keyed_json(df, "age", ["avg_friends"], f"{scratch}/means")
    lines = sorted(r.value for r in spark.read.text(f"{scratch}/means").collect())
    assert lines == ["30\t1.5", "null\t2.0"]
    back = read_keyed_json(spark, f"{scratch}/means", ("age", "int"), [("avg_friends", "double")])
    assert sorted(map(tuple, back.collect()), key=repr) == sorted([(30, 1.5), (None, 2.0)], key=repr)


@pytest.mark.parametrize("line", ['"a"', '"a"\t["b",1.5]', '"a"\t["b",1.5,2,3]', '5\t["b",1.5,2]', '"a"\t["b","1.5",2]', '"a"\t["b",1.5,2.5]', ""])
def test_keyed_json_fails_on_a_malformed_line(spark, scratch, line):
    _write(f"{scratch}/report.txt", f'"a"\t["b",1.5,2]\n{line}\n')
    with pytest.raises(Exception, match="malformed line"):
        read_keyed_json(spark, f"{scratch}/report.txt", ("title", "string"), [("to", "string"), ("score", "double"), ("n", "bigint")]).collect()


def test_writers_refuse_to_overwrite(spark, scratch):
    df = spark.range(3).select(F.col("id"))
    write_text(df, f"{scratch}/out")
    with pytest.raises(Exception):
        write_text(df, f"{scratch}/out")


def test_ratings_split_on_any_white_space(spark, scratch):
    # Made-up rating records for the test.
    _write(f"{scratch}/u.data", "1\t10  4\t978300760\n\n2 11 3 978300761 \n")
    got = sorted((r.user_id, r.item_id, r.rating) for r in read_ratings(spark, f"{scratch}/u.data", sep=None).collect())
    assert got == [(1, 10, 4.0), (2, 11, 3.0)]


@pytest.mark.parametrize("line", ["2 11 3", "2 11 3 978300761 5", "2 11 x 978300761", "2 NULL 3 978300761"])
def test_white_space_ratings_fail_on_a_malformed_record(spark, scratch, line):
    _write(f"{scratch}/u.data", f"1 10 4 978300760\n{line}\n")
    with pytest.raises(Exception):
        read_ratings(spark, f"{scratch}/u.data", sep=None).collect()
