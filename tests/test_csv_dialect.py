"""The loader's CSV dialect against a brute-force character-by-character parser."""

import pytest
from pyspark.errors import PySparkException
from py4j.protocol import Py4JJavaError
from cratedig.schema import FEED_SCHEMAS
from cratedig.sources.csv_lines import read_loader_csv, split_lines
from cratedig.sources.feeds import read_table
from tests.conftest import data_dir


def brute_force_split(line: str):
    """Fields of a line, or None if it ends inside quotes."""
    fields, buf, raw, quoted, i = [], [], [], False, 0
    while i < len(line):
        ch = line[i]
        if quoted:
            if ch == '"' and i + 1 < len(line) and line[i + 1] == '"':
                buf.append('"')
                raw.append('""')
                i += 2
                continue
            if ch == '"':
                quoted = False
            else:
                buf.append(ch)
            raw.append(ch)
        elif ch == '"':
            quoted = True
            raw.append(ch)
        elif ch == ";":
            fields.append(None if "".join(raw) == "NULL" else "".join(buf))
            buf, raw = [], []
        else:
            buf.append(ch)
            raw.append(ch)
        i += 1
    if quoted:
        return None
    fields.append(None if "".join(raw) == "NULL" else "".join(buf))
    return fields


# Lines made up for the test, covering each quoting rule.
LINES = [
    'a;b;c',
    'a;"b;c";d',
    'NULL;"NULL";',
    '"x""y";z"q"w;""""',
    'Blue "Moon";back\\slash;  blanks  ',
    'a;"open',
    '"a"";b',
    ';;',
    '',
    '"";NU"LL";NULL ',
]


@pytest.mark.parametrize("line", LINES)
def test_split_matches_brute_force(spark, line):
    expected = brute_force_split(line)
    n = 3 if expected is None else len(expected)
    row = split_lines(spark.createDataFrame([(line,)], "line string"), [f"f{i}" for i in range(n)]).first()
    if expected is None:
        assert row.well_formed is False
    else:
        assert row.well_formed is True
        assert [row[f"f{i}"] for i in range(n)] == expected


def _upload_oracle(rows):
    """Accepted (upload_id, line_no, fields...) and rejected {upload_id: first bad line} by brute force."""
    by_upload = {}
    for r in rows:
        if r.line_no == 1:
            continue
        fields = brute_force_split(r.line)
        by_upload.setdefault(r.upload_id, []).append((r.line_no, fields))
    accepted, rejected = [], {}
    for uid, lines in by_upload.items():
        bad = [n for n, f in lines if f is None or len(f) != 7]
        if bad:
            rejected[uid] = min(bad)
        else:
            accepted += [(uid, n, *f) for n, f in lines]
    return sorted(accepted, key=repr), rejected


def test_read_loader_csv_skips_header_and_applies_dialect(spark, scratch):
    path = f"{scratch}/users.csv"
    with open(path, "w", encoding="utf-8") as fh:
        # Invented member rows.
        fh.write("nombre;usuario;email;clave\n")
        fh.write('Noa Ríos;noa;"noa@example.com";x"y"\n')
        fh.write("NULL;\"NULL\";;\\\n")
    df = read_loader_csv(spark, path, FEED_SCHEMAS["member_feed"])
    assert [tuple(r) for r in df.collect()] == [("Noa Ríos", "noa", "noa@example.com", "xy"), (None, "NULL", "", "\\")]


def test_read_loader_csv_fails_on_malformed_line(spark, scratch):
    path = f"{scratch}/wants.csv"
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("usuario;titulo;ano\nnoa;Low Tide\n")
    with pytest.raises((PySparkException, Py4JJavaError)):
        read_loader_csv(spark, path, FEED_SCHEMAS["wish_feed"]).collect()


@pytest.mark.parametrize("blank", ["", " \t "])
def test_read_loader_csv_fails_on_blank_line(spark, scratch, blank):
    path = f"{scratch}/wants.csv"
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(f"usuario;titulo;ano\nnoa;Low Tide;1971\n{blank}\nsol;Static;1991\n")
    with pytest.raises((PySparkException, Py4JJavaError)):
        read_loader_csv(spark, path, FEED_SCHEMAS["wish_feed"]).collect()
    marked = read_loader_csv(spark, path, FEED_SCHEMAS["wish_feed"], strict=False)
    assert sorted(r.well_formed for r in marked.collect()) == [False, True, True]


def test_feeds_round_trip_through_loader_csv(spark, scratch):
    """Every feed written as ';'-separated CSV (quoted fields, bare NULL, a header per file) reads back unchanged."""
    from cratedig.plans.catalog import Feeds

    base = data_dir("sf0.001")
    paths = {}
    for name in FEED_SCHEMAS:
        df = read_table(spark, base, name)
        assert df.where(" OR ".join(f"{c} = 'NULL' OR {c} LIKE '%\\n%'" for c in df.columns)).count() == 0
        paths[name] = f"{scratch}/{name}"
        (df.repartition(3).write.option("sep", ";").option("quote", '"').option("escape", '"')
         .option("nullValue", "NULL").option("ignoreLeadingWhiteSpace", False)
         .option("ignoreTrailingWhiteSpace", False).option("header", True).csv(paths[name]))
    feeds = Feeds.from_loader_csv(spark, paths)
    for name in FEED_SCHEMAS:
        original, loaded = read_table(spark, base, name), feeds[name]
        assert original.exceptAll(loaded).count() == 0 and loaded.exceptAll(original).count() == 0
