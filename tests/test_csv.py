"""CSV cutting: records, fields, headers, compared with a character-level parser."""

import random

from brute import header_map, parse_csv
from helpers import bag, landed_frame

from tributary.operators.csv_records import csv_data_records, csv_fields, csv_header_map

# People files with records made up for the test: quoted names, bare ages,
# LF line ends and no final newline.
PEOPLE_FILES = [
    b'name,age\n"Mara Quill",34\n"Odo Brandt",51',
    b'name,age\n"Lena Voss",27\n"Ivo Castell",45\n"Noor Haddad",73\n"Emil Strand",19\n"Ada Moreau",8',
    b'name,age\n"Ruth Okafor",90',
]

EDGE_FILES = [
    b"",  # zero bytes
    b"name,age",  # header only
    b"name,age\n",  # header only, final newline
    b'\xef\xbb\xbfname,age\r\n"A B",1\r\n',  # BOM and CRLF
    b'name,age\n"Smith, John",5\n"He said ""hi""",6\n"multi\nline",7\n',
    b"name,age\n\n\nA B,1\n\n",  # blank lines
    b'name,age\n"A"B C,2\nA"B,3\n',  # text after a closing quote; quote inside a bare field
    b"name,age\nA\rB,4\r\nC D,5\r",  # lone CRs are literal
    b'name,age\n"unterminated,9\nstill inside',
    b"name,age\n,\n,,\nA B\nA B,1,extra,more\n",  # empty, short and long rows
    b"age,name\n7,A B\n",  # reversed header
    b"name,name,age\nA B,C D,3\nE F\n",  # repeated key; short row
    b"name,age\n\xe9t\xe9 x,3\n\xff\xfe,4\n",  # Latin-1 bytes, invalid UTF-8
    b"name,age\n\xd0\x98\xd0\xb2\xd0\xb0\xd0\xbd \xd0\x9f,5\n",  # Cyrillic
    b"name,age\n" + b"x" * 200_000 + b" y,1\n",  # a very long field
    b'name,age\n"",""\n" ",1\n',
    b"\n\nname,age\nA B,1",  # leading blank lines
]


def expected_fields(contents):
    out = []
    for i, c in enumerate(contents):
        for no, f in enumerate(parse_csv(c.decode("utf-8", "replace"))):
            out.append((1000 + i, no, f))
    return bag(out)


def test_people_files_cut_into_records(spark):
    got = csv_fields(landed_frame(spark, PEOPLE_FILES)).collect()
    assert bag(got) == expected_fields(PEOPLE_FILES)
    assert len(got) == 11
    first = {(r.file_id, r.record_no): r.fields for r in got}
    assert first[(1000, 0)] == ["name", "age"]
    assert first[(1000, 1)] == ["Mara Quill", "34"]
    assert first[(1001, 5)] == ["Ada Moreau", "8"]


def test_edge_files_match_character_parser(spark):
    got = csv_fields(landed_frame(spark, EDGE_FILES)).collect()
    assert bag(got) == expected_fields(EDGE_FILES)


def test_specific_edge_values(spark):
    rows = {(r.file_id, r.record_no): r.fields for r in csv_fields(landed_frame(spark, EDGE_FILES)).collect()}
    assert not any(k[0] == 1000 for k in rows)  # zero-byte file: no records
    assert rows[(1002, 0)] == ["name", "age"] and (1002, 1) not in rows
    assert rows[(1003, 0)] == ["name", "age"]  # BOM dropped
    assert rows[(1003, 1)] == ["A B", "1"]
    assert rows[(1004, 1)] == ["Smith, John", "5"]
    assert rows[(1004, 2)] == ['He said "hi"', "6"]
    assert rows[(1004, 3)] == ["multi\nline", "7"]
    assert rows[(1005, 1)] == ["A B", "1"] and (1005, 2) not in rows
    assert rows[(1006, 1)] == ["AB C", "2"]
    assert rows[(1006, 2)] == ['A"B', "3"]
    assert rows[(1007, 1)] == ["A\rB", "4"]
    assert rows[(1007, 2)] == ["C D", "5\r"]
    assert rows[(1008, 1)] == ["unterminated,9\nstill inside"]
    assert rows[(1009, 1)] == ["", ""]
    assert rows[(1009, 2)] == ["", "", ""]
    assert rows[(1012, 1)] == ["�t� x", "3"]
    assert len(rows[(1014, 1)][0]) == 200_002


def test_random_texts_match_character_parser(spark):
    rng = random.Random(7)
    alphabet = ['a', 'b', ' ', ',', '"', '\n', '\r', 'é']
    texts = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 40))).encode() for _ in range(400)]
    got = csv_fields(landed_frame(spark, texts)).collect()
    assert bag(got) == expected_fields(texts)


def test_header_map_binds_by_name(spark):
    got = csv_header_map(landed_frame(spark, EDGE_FILES)).collect()
    exp = []
    for i, c in enumerate(EDGE_FILES):
        recs = parse_csv(c.decode("utf-8", "replace"))
        for no, f in enumerate(recs[1:], 1):
            for k, v in header_map(recs[0], f).items():
                exp.append((1000 + i, no, k, v))
    assert bag(got) == bag(exp)
    as_map = {}
    for r in got:
        as_map.setdefault((r.file_id, r.record_no), {})[r.key] = r.value
    assert as_map[(1010, 1)] == {"age": "7", "name": "A B"}  # reversed header binds by name
    assert as_map[(1011, 1)] == {"name": "C D", "age": "3"}  # a repeated key keeps its last value
    assert as_map[(1011, 2)] == {"name": "E F"}  # short row: only positions it has


def test_data_records_carry_their_header(spark):
    rows = csv_data_records(landed_frame(spark, PEOPLE_FILES)).collect()
    assert len(rows) == 8
    assert all(r.header == ["name", "age"] and r.record_no >= 1 for r in rows)


def test_no_shuffle_in_record_cutting(spark):
    plan = csv_fields(landed_frame(spark, PEOPLE_FILES))._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert "Python" not in plan


def test_first_record_is_the_header(spark):
    from pyspark.sql import functions as F

    from tributary.functions.csv import decode_utf8, first_record, split_fields

    rng = random.Random(9)
    alphabet = ['a', ' ', ',', '"', '\n', '\r']
    texts = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 30))).encode() for _ in range(300)] + EDGE_FILES
    df = landed_frame(spark, texts).select(
        "file_id", first_record(decode_utf8(F.col("content"))).alias("r")
    ).select("file_id", F.when(F.col("r") != "", split_fields(F.col("r"))).alias("h"))
    got = {r.file_id: r.h for r in df.collect()}
    for i, t in enumerate(texts):
        recs = parse_csv(t.decode("utf-8", "replace"))
        assert got[1000 + i] == (recs[0] if recs else None)
