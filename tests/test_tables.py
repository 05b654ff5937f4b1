"""The CSV and product jobs over the small tables, against brute force."""

import datetime as dt
import glob
import math
import os
from collections import Counter, defaultdict

import pandas as pd
import pytest
from brute import decode, file_records, header_map, outcomes, people_rows, running_products

from tributary.plans import files, people, records
from tributary.sinks.text import current_text, read_ordered_text


def _table(folder, name):
    df = pd.read_parquet(os.path.join(folder, f"{name}.parquet"))
    for c in df.columns:
        if str(df[c].dtype).startswith("datetime64"):
            df[c] = df[c].dt.tz_convert(None)
    return df


def _bag(rows):
    return Counter(tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in rows)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_dir):
    folder = os.path.join(data_dir, request.param)
    landed = _table(folder, "landed_files")
    return folder, landed, outcomes(landed)


def test_csv_fields_and_header_map(spark, tables):
    folder, landed, _ = tables
    fields, keyed = [], []
    for r in landed.itertuples():
        recs = file_records(r.content)
        for no, f in enumerate(recs):
            fields.append((r.file_id, no, f))
            if no:
                keyed += [(r.file_id, no, k, v) for k, v in header_map(recs[0], f).items()]
    assert _bag(people.csv_fields(spark, folder).collect()) == _bag(fields)
    assert _bag(people.csv_header_map(spark, folder).collect()) == _bag(keyed)


def test_decode_records(spark, tables):
    folder, landed, _ = tables
    exp = []
    for r in landed.itertuples():
        recs = file_records(r.content)
        for no, f in enumerate(recs[1:], 1):
            exp.append((r.file_id, no, *decode(header_map(recs[0], f))))
    assert _bag(people.decode_records(spark, folder).collect()) == _bag(exp)


def test_quarantine_etl_and_reports(spark, tables):
    folder, landed, oc = tables
    assert _bag(people.csv_people_etl_quarantine(spark, folder).collect()) == people_rows(landed)
    by_reason = defaultdict(lambda: [0, set()])
    for o in oc:
        if o["error"]:
            by_reason[(o["folder"], o["error"])][0] += 1
            by_reason[(o["folder"], o["error"])][1].add(o["file_id"])
    exp = {(f, e, n, len(ids)) for (f, e), (n, ids) in by_reason.items()}
    assert {tuple(r) for r in people.quarantine_by_reason(spark, folder).collect()} == exp
    n_files = Counter(landed.folder)
    status = {r.folder: r for r in people.strict_folder_status(spark, folder).collect()}
    assert set(status) == set(n_files)
    for f, n in n_files.items():
        recs = [o for o in oc if o["folder"] == f]
        bad = sorted((o["landed_at"], o["file_id"], o["record_no"], o["error"]) for o in recs if o["error"])
        row = status[f]
        assert (row.n_files, row.n_records, row.ok) == (n, len(recs), not bad)
        if bad:
            assert (row.first_bad_file_id, row.first_bad_record_no, row.first_error) == bad[0][1:]


def test_file_report_and_header_profile(spark, tables):
    folder, landed, oc = tables
    bad = Counter(o["file_id"] for o in oc if o["error"])
    exp, profile = [], defaultdict(lambda: [0, 0])
    for r in landed.itertuples():
        recs = file_records(r.content)
        try:
            bytes(r.content).decode("utf-8")
            ok = True
        except UnicodeDecodeError:
            ok = False
        h = recs[0] if recs else None
        exp.append((r.file_id, r.folder, r.file_name, ok, None if h is None else ",".join(h),
                    bool(h and "name" in h), bool(h and "age" in h), max(len(recs) - 1, 0), bad[r.file_id]))
        if h is not None:
            profile[",".join(h)][0] += 1
            profile[",".join(h)][1] += len(recs) - 1
    assert _bag(files.csv_file_report(spark, folder).collect()) == _bag(exp)
    assert {tuple(r) for r in files.header_profile(spark, folder).collect()} == {(h, a, b) for h, (a, b) in profile.items()}


def test_concat_files_numbers_files_in_blocks(spark, tables):
    folder, landed, _ = tables
    main = "/srv/landing/people/main"
    rows = people.concat_files(spark, folder, folder=main).collect()
    ordered = sorted(rows, key=lambda r: r.ordinal)
    assert [r.ordinal for r in ordered] == list(range(1, len(rows) + 1))
    exp = []
    for r in landed[landed.folder == main].itertuples():
        exp += [(r.file_id, no, f) for no, f in enumerate(file_records(r.content)[1:], 1)]
    assert _bag((r.file_id, r.record_no, r.fields) for r in rows) == _bag(exp)
    # Each file is one contiguous block, in record order.
    seen, last = [], None
    for r in ordered:
        if r.file_id != last:
            assert r.file_id not in seen
            seen.append(r.file_id)
            last, expect_no = r.file_id, 1
        assert r.record_no == expect_no
        expect_no += 1


def test_people_text_per_folder(spark, tables, scratch):
    folder, _, oc = tables
    out = os.path.join(scratch, "text")
    rows = people.csv_people_to_text(spark, folder, output_path=out).collect()
    per = defaultdict(list)
    for o in sorted((o for o in oc if o["error"] is None), key=lambda o: (o["landed_at"], o["file_id"], o["record_no"])):
        per[o["folder"]].append(f"GoodRecord({o['first_name']},{o['last_name']},{o['age']})")
    assert {tuple(r) for r in rows} == {(f, i + 1, line) for f, ls in per.items() for i, line in enumerate(ls)}
    # One text folder per landing folder, lines in order, each ending in LF.
    written = {}
    for sub in glob.glob(os.path.join(current_text(spark, out), "folder=*")):
        written[sub] = read_ordered_text(sub)
    assert sorted(written.values()) == sorted("".join(x + "\n" for x in ls) for ls in per.values())


def test_declared_header_reads_by_position(spark, tables, scratch):
    folder, landed, _ = tables
    exp = Counter()
    for r in landed.itertuples():
        recs = file_records(r.content)
        if recs and recs[0] == ["name", "age"]:
            sub = pd.DataFrame([r._asdict()])
            exp.update(people_rows(sub))
    out = os.path.join(scratch, "declared")
    assert _bag(people.csv_people_declared_header(spark, folder, output_path=out).collect()) == exp
    rejected = {}
    for r in landed.itertuples():
        recs = file_records(r.content)
        if recs and recs[0] != ["name", "age"]:
            rejected[r.file_id] = ",".join(recs[0])
    assert {r.file_id: r.header for r in people.read_rejected(spark, out).collect()} == rejected


def test_incremental_windows_compose(spark, tables, scratch):
    folder, landed, _ = tables
    t1, t2, t3 = dt.datetime(2026, 10, 1), dt.datetime(2026, 11, 15), dt.datetime(2027, 1, 1)
    out = os.path.join(scratch, "inc")
    a = people.csv_people_incremental(spark, folder, t1, t2, output_path=out).collect()
    b = people.csv_people_incremental(spark, folder, t2, t3, output_path=out).collect()
    whole = people.csv_people_incremental(spark, folder, t1, t3, output_path=os.path.join(scratch, "whole")).collect()
    assert _bag(a) + _bag(b) == _bag(whole) == people_rows(landed[(landed.landed_at > t1) & (landed.landed_at <= t3)])
    assert people.next_window_start(spark, out) == t3
    with pytest.raises(ValueError, match="overlaps"):
        people.csv_people_incremental(spark, folder, t1, t3, output_path=out)


def test_strict_etl_on_clean_and_dirty_folders(spark, tables):
    folder, landed, oc = tables
    by_folder = defaultdict(list)
    for o in oc:
        by_folder[o["folder"]].append(o)
    clean = [f for f in set(landed.folder) if by_folder[f] and all(o["error"] is None for o in by_folder[f])]
    dirty = [f for f in set(landed.folder) if any(o["error"] for o in by_folder[f])]
    for f in clean[:2]:
        got = people.csv_people_etl(spark, folder, folder=f).collect()
        assert _bag(got) == Counter((o["first_name"], o["last_name"], o["age"]) for o in by_folder[f])
    if dirty:
        with pytest.raises(Exception):
            people.csv_people_etl(spark, folder, folder=dirty[0])


def test_write_lines_text(spark, tables, scratch):
    folder, _, _ = tables
    out = os.path.join(scratch, "lines")
    rows = sorted(records.write_lines(spark, folder, output_path=out).collect())
    assert [r.line_no for r in rows] == list(range(1, len(rows) + 1))
    text = current_text(spark, out)
    assert read_ordered_text(text) == "".join(r.line + "\n" for r in rows)
    assert glob.glob(os.path.join(text, "part-*"))


def test_quarantine_side_and_rejected_files(spark, tables):
    folder, landed, oc = tables
    exp = Counter(
        (o["folder"], o["file_id"], o["file_name"], o["record_no"], o["error"], tuple(o["fields"])) for o in oc if o["error"]
    )
    assert _bag(people.csv_people_quarantine(spark, folder).collect()) == exp
    rejected = {}
    for r in landed.itertuples():
        recs = file_records(r.content)
        if recs and recs[0] != ["name", "age"]:
            rejected[r.file_id] = ",".join(recs[0])
    assert {r.file_id: r.header for r in people.declared_header_rejected_files(spark, folder).collect()} == rejected


def test_incremental_rerun_returns_the_recorded_window(spark, tables, scratch):
    folder, landed, _ = tables
    t1, t2, t3 = dt.datetime(2026, 10, 1), dt.datetime(2026, 11, 15), dt.datetime(2027, 1, 1)
    out = os.path.join(scratch, "inc")
    a = _bag(people.csv_people_incremental(spark, folder, t1, t2, output_path=out).collect())
    again = _bag(people.csv_people_incremental(spark, folder, t1, t2, output_path=out).collect())
    b = _bag(people.csv_people_incremental(spark, folder, t2, t3, output_path=out).collect())
    assert again == a
    # A run that never reached the window log (an interrupted one) is ignored.
    orphan = os.path.join(out, "tables", "window=orphan", "run=0")
    people.write_outcomes(people.people_outcomes(people.landed_files(spark, folder)), orphan)
    whole = people_rows(landed[(landed.landed_at > t1) & (landed.landed_at <= t3)])
    assert _bag(people.read_incremental_people(spark, out).collect()) == a + b == whole


def test_merged_sources_keep_every_record(spark, tables):
    folder, landed, _ = tables
    feed = _table(folder, "raw_people").astype({"age": "Int64"}).astype(object)
    exp = Counter((r.name, r.age) for r in feed.where(feed.notna(), None).itertuples())
    for r in landed.itertuples():
        recs = file_records(r.content)
        for f in recs[1:]:
            name, age, error = decode(header_map(recs[0], f))
            exp[(name, age)] += error is None
    assert _bag(records.merge_sources(spark, folder).collect()) == +exp


def test_a_second_run_replaces_the_lines(spark, tables, scratch):
    folder, _, _ = tables
    texts = []
    for _ in range(2):
        records.write_lines(spark, folder, output_path=scratch)
        texts.append(current_text(spark, scratch))
    assert texts[0] != texts[1] and read_ordered_text(texts[0]) == read_ordered_text(texts[1])


def _brute_latency(folder):
    landed = _table(folder, "landed_files")
    watched = _table(folder, "watched_folders")
    events = _table(folder, "folder_changes")
    starts = {r.folder: r.watch_started_at for r in watched.itertuples() if not pd.isna(r.watch_started_at)}
    polls = {r.folder: r.poll_interval_ms for r in watched.itertuples()}
    created = defaultdict(list)
    for r in events[events.change == "Creation"].itertuples():
        created[r.path].append(r.observed_at)
    by_name = defaultdict(list)
    for r in landed.itertuples():
        by_name[(r.folder, r.file_name)].append((r.landed_at, r.file_id))
    delays = defaultdict(list)
    for (fold, name), group in by_name.items():
        if fold not in starts:
            continue
        group.sort()
        for (at, _fid), nxt in zip(group, group[1:] + [None]):
            if at <= starts[fold]:
                continue
            hits = [c for c in created[f"{fold}/{name}"] if c >= at and (nxt is None or c < nxt[0])]
            delays[fold].append(None if not hits else (min(hits) - at).value // 1000 / 1000.0)
    out = {}
    for fold, ds in delays.items():
        got = sorted(d for d in ds if d is not None)

        def pct(p):
            return got[max(math.ceil(p * len(got)) - 1, 0)] if got else None

        out[fold] = (polls[fold], len(ds), len(got), len(ds) - len(got), pct(0.5), pct(0.95), max(got) if got else None)
    return out


def test_creation_latency_matches_brute_force(spark, tables):
    from tributary.plans import watch

    folder, _, _ = tables
    got = {r.folder: tuple(r)[1:] for r in watch.creation_latency(spark, folder).collect()}
    exp = _brute_latency(folder)
    assert set(got) == set(exp)
    for fold, row in exp.items():
        for a, b in zip(got[fold], row):
            assert (a is None and b is None) or math.isclose(a, b, rel_tol=1e-9), (fold, got[fold], row)
    missed = Counter(r.folder for r in watch.missed_creations(spark, folder).collect())
    assert {f: r[3] for f, r in got.items() if r[3]} == dict(missed)
