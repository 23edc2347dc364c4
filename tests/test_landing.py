"""CSV landing: the Spark parser against a plain Python parser of the same rules."""

from __future__ import annotations

import datetime as dt
import re

import pyarrow.parquet as pq
import pytest

from tripstack.plans import landing as landing_jobs
from tripstack.schema import CSV_COLUMN_TYPES, CSV_HEADER_COLUMNS
from tripstack.sources import landing

INT = re.compile(r"^[+-]?[0-9]+$")
DEC = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$")
TS = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?$")


def split_fields(text: str):
    """Split on commas outside double quotes; None when the quoting is broken."""
    out, cur, i, quoted_field = [], "", 0, False
    while i <= len(text):
        if i == len(text) or text[i] == ",":
            out.append(cur)
            cur = ""
            i += 1
            if i > len(text):
                break
            continue
        if text[i] == '"' and cur == "":
            j = i + 1
            buf = ""
            while j < len(text):
                if text[j] == '"' and j + 1 < len(text) and text[j + 1] == '"':
                    buf += '""'
                    j += 2
                elif text[j] == '"':
                    break
                else:
                    buf += text[j]
                    j += 1
            if j >= len(text) or (j + 1 < len(text) and text[j + 1] != ","):
                return None
            cur = '"' + buf + '"'
            i = j + 1
            continue
        if text[i] == '"':
            return None
        cur += text[i]
        i += 1
    return out


def unquote(f):
    if len(f) >= 2 and f[0] == '"' and f[-1] == '"':
        return f[1:-1].replace('""', '"')
    return f


def parse_value(raw, kind):
    if raw is None or raw == "":
        return None, False
    if kind in ("bigint", "int"):
        if not INT.match(raw):
            return None, True
        v = int(raw)
        limit = 2**63 if kind == "bigint" else 2**31
        return (v, False) if -limit <= v < limit else (None, True)
    if kind == "double":
        return (float(raw), False) if DEC.match(raw) else (None, True)
    if kind == "timestamp_ntz":
        if not TS.match(raw):
            return None, True
        try:
            text = raw.replace("T", " ")
            base, _, frac = text.partition(".")
            value = dt.datetime.strptime(base, "%Y-%m-%d %H:%M:%S")
            return value.replace(microsecond=int((frac + "000000")[:6]) if frac else 0), False
        except ValueError:
            return None, True
    return raw, False


def python_parse(rows):
    """(accepted rows by (file, line_no), rejected keys, skipped count)."""
    headers = {r["file_name"]: r["line"].rstrip("\r") if r["line"].endswith("\r") else r["line"] for r in rows if r["line_no"] == 1}
    accepted, rejected, skipped = {}, set(), 0
    for r in rows:
        text = r["line"][:-1] if r["line"].endswith("\r") else r["line"]
        header = headers.get(r["file_name"])
        if r["line_no"] == 1 or text.strip() == "" or text == header:
            skipped += 1
            continue
        fields = split_fields(text)
        hfields = header.split(",")
        if fields is None or len(fields) != len(hfields):
            rejected.add((r["file_name"], r["line_no"]))
            continue
        values = [unquote(f) for f in fields]
        out, bad = {}, False
        for name in CSV_HEADER_COLUMNS:
            raw = values[hfields.index(name)] if name in hfields else None
            v, b = parse_value(raw, CSV_COLUMN_TYPES[name])
            out[name], bad = v, bad or b
        if bad:
            rejected.add((r["file_name"], r["line_no"]))
        else:
            accepted[(r["file_name"], r["line_no"])] = out
    return accepted, rejected, skipped


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_parser_matches_python_parser(spark, request, folder):
    source_dir = request.getfixturevalue(folder)
    rows = pq.read_table(f"{source_dir}/trip_csv_lines.parquet").to_pylist()
    want_ok, want_bad, want_skip = python_parse(rows)
    parsed = landing_jobs.parsed_landing(spark, source_dir).cache()
    got_ok = {(r.file_name, r.line_no): r for r in landing.accepted_rows(parsed).collect()}
    got_bad = {(r.file_name, r.line_no) for r in landing.quarantined_rows(parsed).collect()}
    skipped = parsed.filter("status = 'skipped'").count()
    assert set(got_ok) == set(want_ok)
    assert got_bad == want_bad
    assert skipped == want_skip
    assert len(got_ok) + len(got_bad) + skipped == len(rows)
    for key, want in want_ok.items():
        got = got_ok[key].asDict()
        for name in CSV_HEADER_COLUMNS:
            assert got[name] == want[name], (key, name)


def test_quoted_and_odd_lines(spark):
    # Made-up landing lines for the test, one file with a short header.
    header = "trip_id,VendorID,trip_distance,fare_amount,store_and_fwd_flag"
    lines = [
        ("f.csv", 1, header + "\r"),
        ("f.csv", 2, '1,2,"3.5",4.00,"N"\r'),
        ("f.csv", 3, '2,2,"1,234.5",4.00,N'),
        ("f.csv", 4, "3,2,1.0,$12.50,N"),
        ("f.csv", 5, ""),
        ("f.csv", 6, header),
        ("f.csv", 7, "4,2,1.0"),
        ("f.csv", 8, 'x"y,2,1.0,2.0,N'),
        ("f.csv", 9, "5,02,-1.5,+2.,Y"),
    ]
    df = spark.createDataFrame(lines, "file_name string, line_no int, line string")
    parsed = landing.parse_lines(landing.with_headers(df))
    status = {r.line_no: (r.status, r.reason) for r in parsed.collect()}
    assert status[2] == ("accepted", None)
    assert status[3] == ("rejected", "bad_value:trip_distance")
    assert status[4] == ("rejected", "bad_value:fare_amount")
    assert status[5][0] == status[6][0] == status[1][0] == "skipped"
    assert status[7] == ("rejected", "field_count")
    assert status[8] == ("rejected", "unbalanced_quotes")
    assert status[9] == ("accepted", None)
    ok = {r.line_no: r for r in landing.accepted_rows(parsed).collect()}
    assert ok[2].trip_distance == 3.5 and ok[2].store_and_fwd_flag == "N" and ok[2].congestion_surcharge is None
    assert ok[9].VendorID == 2 and ok[9].fare_amount == 2.0


def test_header_drift(spark, odd):
    rows = pq.read_table(f"{odd}/trip_csv_lines.parquet").to_pylist()
    got = {r.file_name: r for r in landing_jobs.csv_header_drift_report(spark, odd).collect()}
    files = {r["file_name"] for r in rows}
    assert set(got) == files
    for f in files:
        lines = [r for r in rows if r["file_name"] == f]
        head = next(r["line"] for r in lines if r["line_no"] == 1)
        fields = head.rstrip("\r").split(",") if head.endswith("\r") else head.split(",")
        header_text = ",".join(fields)
        data = [r for r in lines if r["line_no"] != 1]
        n = sum(1 for r in data if (r["line"][:-1] if r["line"].endswith("\r") else r["line"]).strip() != "" and (r["line"][:-1] if r["line"].endswith("\r") else r["line"]) != header_text)
        g = got[f]
        assert g.header_columns == len(fields)
        assert g.missing_columns == [c for c in CSV_HEADER_COLUMNS if c not in fields]
        assert g.unexpected_columns == [c for c in fields if c not in CSV_HEADER_COLUMNS]
        assert g.crlf == head.endswith("\r")
        assert g.data_lines == n


def test_load_writes_accepted_and_quarantine_tables(spark, odd):
    from tripstack.plans.environment import Environment

    env = Environment.scratch(spark)
    lines = landing_jobs.landing_lines(spark, odd)
    accepted = landing_jobs.load_landing_lines(spark, env, lines)
    quarantine = spark.table(f"{env.schema}.{landing_jobs.CSV_QUARANTINE}")
    skipped = landing_jobs.parsed_landing(spark, odd).filter("status = 'skipped'").count()
    assert accepted.count() + quarantine.count() + skipped == lines.count()
    assert quarantine.columns == ["file_name", "line_no", "text", "reason"]
