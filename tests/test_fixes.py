"""Corrected files and the people registry against plain Python over the same tables."""

import os
from collections import Counter, defaultdict

import pandas as pd
import pytest
from brute import outcomes, split_full

from tributary.plans import fixes, registry
from tributary.plans.people import read_people, read_quarantine

NAMES = ("first_name", "last_name", "age")


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


def _read(folder, name):
    return pd.read_parquet(os.path.join(folder, f"{name}.parquet"))


def _sides(folder):
    """Records before and after the fixes, by file and record number, and each fixed file's fix."""
    landed = _read(folder, "landed_files")
    last = _read(folder, "file_fixes").sort_values(["fixed_at", "fix_id"]).drop_duplicates("file_id", keep="last")
    fixed = landed.drop(columns="content").merge(last[["file_id", "fix_id", "content"]], on="file_id")
    old, new = ({(o["file_id"], o["record_no"]): o for o in outcomes(t)} for t in (landed, fixed))
    return old, new, dict(zip(fixed.file_id, fixed.fix_id))


def test_quarantined_records_are_decoded_again(spark, folder):
    old, new, fix = _sides(folder)
    expected = Counter()
    for (file, no), o in old.items():
        if o["error"] and file in fix:
            n = new.get((file, no), {"error": "missing_record"})
            values = [None] * 3 if n["error"] else [n[c] for c in NAMES]
            expected[(file, no, o["error"], fix[file], n["error"], *values)] += 1
    assert Counter(map(tuple, fixes.quarantine_replay(spark, folder).collect())) == expected


def test_fixed_files_replace_their_rows(spark, folder, scratch):
    old, new, fix = _sides(folder)
    path = os.path.join(scratch, "people")
    got = {tuple(r) for r in fixes.apply_file_fixes(spark, folder, path).collect()}
    after = {k: o for k, o in old.items() if k[0] not in fix} | new

    def people(rows):
        return {k: tuple(o[c] for c in NAMES) for k, o in rows.items() if not o["error"]}

    was, now = people(old), people(after)
    changes = set()
    for k in was.keys() | now.keys():
        if was.get(k) != now.get(k):
            change = "insert" if k not in was else "update" if k in now else "delete"
            changes.add((*k, change, *now.get(k, (None,) * 3)))
    assert got == changes
    assert {(r.file_id, r.record_no): tuple(r[c] for c in NAMES) for r in read_people(spark, path).collect()} == now
    bad = {(r.file_id, r.record_no, r.error) for r in read_quarantine(spark, path).collect()}
    assert bad == {(*k, o["error"]) for k, o in after.items() if o["error"]}


def test_each_person_is_registered_once(spark, folder):
    rows = defaultdict(lambda: [0, set(), set(), []])
    for o in outcomes(_read(folder, "landed_files")):
        if not o["error"]:
            row = rows[tuple(o[c] for c in NAMES)]
            row[0] += 1
            row[1].add(o["file_id"])
            row[3].append(o["landed_at"])
    for r in _read(folder, "raw_people").astype({"age": "Int64"}).itertuples():
        if r.name is not None and r.age is not pd.NA and (parts := split_full(r.name)):
            rows[(*parts, int(r.age))][2].add(r.person_id)
    expected = {k: (n, len(files), len(feed), min(at).value // 1000 if at else None) for k, (n, files, feed, at) in rows.items()}
    registered = registry.people_registry(spark, folder).selectExpr(
        *NAMES, "n_file_records", "n_files", "n_feed", "unix_micros(first_landed_at) as at"
    )
    got = {tuple(r)[:3]: tuple(r)[3:] for r in registered.collect()}
    assert got == expected
