"""Landing directories on disk: the native declared-column reader and
new-files-only streams."""

import os
import time

import pytest
from tributary.plans.people import directory_people_etl

# Names below are made up for the test.
FILE_A = b'name,age\n"Mara Quill",34\n"Brandt, Odo",51\n"He said ""hi"" x",1\n"multi\nline",7\nshort\n"",5\n A B ,6'
FILE_B = b"name,age\nLena Voss,27\n"


def write(folder, name, content, age_days=0):
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    with open(path, "wb") as fh:
        fh.write(content)
    stamp = time.time() - age_days * 86400
    os.utime(path, (stamp, stamp))
    return path


def test_directory_etl_reads_subfolders_by_each_header(spark, scratch):
    root = os.path.join(scratch, "landing")
    write(os.path.join(root, "east"), "a.csv", FILE_B)
    write(os.path.join(root, "west", "2026"), "b file.csv", b"age,name,city\r\n41,Ada Lovelace,London\r\n", age_days=400)
    write(os.path.join(root, "west"), "c.csv", b"name,age\nMononym,3\nX Y,2147483648\n")
    write(os.path.join(root, "east"), "_hidden.csv", FILE_B)
    write(os.path.join(root, "east"), ".partial.csv", FILE_B)
    people = directory_people_etl(spark, root, output_path=os.path.join(scratch, "out"))
    got = {(os.path.basename(r.folder), r.file_name, r.record_no, r.first_name, r.last_name, r.age) for r in people.collect()}
    assert got == {("east", "a.csv", 1, "Lena", "Voss", 27), ("2026", "b file.csv", 1, "Ada", "Lovelace", 41)}


def test_small_files_are_read_in_few_tasks(spark, scratch):
    landing, out = os.path.join(scratch, "landing"), os.path.join(scratch, "out")
    os.makedirs(landing)
    n = 64 * spark.sparkContext.defaultParallelism
    for i in range(n):
        with open(f"{landing}/{i}.csv", "wb") as f:
            f.write(b"name,age\nMara Quill,34\n")  # made up for the test
    assert directory_people_etl(spark, landing, out).count() == n
    written = [x for x in os.listdir(f"{out}/outcome=valid") if x.endswith(".parquet")]
    assert len(written) <= spark.sparkContext.defaultParallelism + 1
