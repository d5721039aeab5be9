"""Line grammars: combined, normalised and legacy forms.

All log lines here are invented for the tests; addresses come from documentation ranges.
"""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from logspark.operators import parsing as prs
from logspark.operators.incremental import encoded
from tests.conftest import lines_df

BASE = '192.0.2.1 - - [05/Mar/2017:01:02:03 +0100] "GET /a HTTP/1.1" 200 512 "-" "UA"'
BASE_T = 1488675723
BASE_NORMALIZED = '2017-03-05 01:02:03 192.0.2.1 "GET /a HTTP/1.1" 200 512 "-" "UA"'


def parse_one(spark, line):
    rows = prs.parse_combined(lines_df(spark, [line])).collect()
    return rows[0] if rows else None


def test_base_line(spark):
    r = parse_one(spark, BASE)
    assert (r.ipnr, r.t, r.method, r.path, r.protocol, r.status, r.size, r.referrer, r.agent) == (
        "192.0.2.1", BASE_T, "GET", "/a", "HTTP/1.1", 200, 512, "-", "UA"
    )


def test_accepted_variants(spark):
    variants = {
        "offset": BASE.replace("+0100", "+0900"),
        "space_in_path": BASE.replace("/a HTTP", "/a b?x=1 HTTP"),
        "extra_field": BASE + ' "extra"',
        "escaped_quote": BASE.replace('"UA"', '"x \\"y\\""'),
        "unknown_method": BASE.replace("GET", "PROPFIND"),
        "one_digit_day": BASE.replace("05/Mar", "5/Mar"),
        "quote_in_path": BASE.replace("/a HTTP", '/a"b HTTP'),
    }
    df = lines_df(spark, list(variants.values()))
    got = {r.line_no: r for r in prs.parse_combined(df).collect()}
    by_name = {name: got.get(i + 1) for i, name in enumerate(variants)}
    assert all(v is not None for v in by_name.values()), by_name
    assert by_name["offset"].t == BASE_T
    assert by_name["space_in_path"].path == "/a b?x=1"
    assert by_name["extra_field"].agent == "UA"
    assert by_name["escaped_quote"].agent == "x \\"
    assert by_name["unknown_method"].method == "PROPFIND"
    assert by_name["one_digit_day"].t == BASE_T
    assert by_name["quote_in_path"].path == '/a"b'
    assert encoded(prs.parse_combined(df)).filter(F.col("line_no") == 5).count() == 0


def test_rejected_variants(spark):
    rejected = [
        BASE.replace("200 512", "200 -"),
        BASE.replace("+0100", "-0500"),
        BASE.replace("192.0.2.1", "2001:db8::1"),
        BASE.replace("- - [", "- bob ["),
        BASE.replace('"GET /a HTTP/1.1"', '"-"'),
        BASE.replace('"-" "UA"', '"a\\"b" "UA"'),
        BASE.replace("Mar", "Xyz"),
        BASE.replace("05/Mar", "31/Feb"),
        BASE.replace("01:02:03", "24:02:03"),
        BASE.replace("01:02:03", "01:02:60"),
        "",
        BASE[:40],
        "\x00\x01\x02 binary junk",
    ]
    df = lines_df(spark, rejected)
    assert prs.parse_combined(df).count() == 0
    out = prs.rejected_combined(df).orderBy("line_no").collect()
    assert [r.value for r in out] == rejected


def test_accepted_and_rejected_partition_the_input(spark):
    lines = [BASE, BASE.replace("Mar", "Xyz"), BASE, ""]
    df = lines_df(spark, lines)
    ok = {r.line_no for r in prs.parse_combined(df).collect()}
    bad = {r.line_no for r in prs.rejected_combined(df).collect()}
    assert ok | bad == {1, 2, 3, 4} and not ok & bad


def test_normalize(spark):
    df = lines_df(spark, [BASE, BASE.replace("05/Mar", "5/Mar"), BASE.replace("Mar", "Xyz")])
    out = prs.normalize_combined(df).orderBy("line_no").collect()
    assert [(r.month, r.value) for r in out] == [("2017-03", BASE_NORMALIZED)] * 2


def test_parse_normalized(spark):
    df = lines_df(spark, [BASE_NORMALIZED, BASE_NORMALIZED + " trailing", "2017-02-30 01:02:03 1.2.3.4 x"])
    out = prs.parse_normalized(df).orderBy("line_no").collect()
    assert [(r.line_no, r.t, r.ipnr, r.path) for r in out] == [(1, BASE_T, "192.0.2.1", "/a"), (2, BASE_T, "192.0.2.1", "/a")]


def test_strict_parse_fails_on_bad_line(spark):
    import pytest

    df = lines_df(spark, [BASE_NORMALIZED, "not a log line"])
    with pytest.raises(Exception, match="unparsable line"):
        prs.parse_normalized_strict(df).collect()


def test_upgrade_legacy(spark):
    cases = {
        "x [a] y [b] z": "x y [b] z",
        "x [] y": "x [] y",
        "x [a]": "x [a]",
        "x [] y [host] z": "x [] y z",
        "2024-01-06 20:36:52 [www.example] 192.0.2.9 rest": "2024-01-06 20:36:52 192.0.2.9 rest",
    }
    df = lines_df(spark, list(cases))
    out = [r.value for r in prs.upgrade_legacy(df).orderBy("line_no").collect()]
    assert out == list(cases.values())


def test_parse_legacy(spark):
    legacy = BASE_NORMALIZED.replace("01:02:03 ", "01:02:03 [host.example] ")
    df = lines_df(spark, [legacy, BASE_NORMALIZED.replace("01:02:03 ", "01:02:03 [] ")])
    out = prs.parse_legacy(df).collect()
    assert [(r.line_no, r.t) for r in out] == [(1, BASE_T)]


_token = st.text(alphabet=st.characters(min_codepoint=33, max_codepoint=0x2FF, blacklist_characters='"'), min_size=1, max_size=12)
_record = st.tuples(
    st.tuples(*[st.integers(0, 999)] * 4),
    st.datetimes(),
    st.sampled_from(["GET", "POST", "HEAD", "PUT", "OPTIONS", "get", "PROPFIND"]),
    st.text(alphabet=st.characters(min_codepoint=32, max_codepoint=0x2FF, blacklist_characters="\n\r"), max_size=30),
    st.integers(100, 599),
    st.integers(0, 10**12),
    _token,
    _token,
)


@settings(max_examples=4, deadline=None)
@given(st.lists(_record, min_size=1, max_size=40))
def test_render_then_parse_is_identity(spark, records):
    months = prs.MONTHS
    lines, expected = [], []
    for (a, b, c, d), ts, method, path, status, size, ref, agent in records:
        ts = ts.replace(year=max(ts.year, 1000), microsecond=0)
        addr = f"{a}.{b}.{c}.{d}"
        stamp = f"{ts.day:02d}/{months[ts.month - 1]}/{ts.year:04d}:{ts.strftime('%H:%M:%S')} +0100"
        lines.append(f'{addr} - - [{stamp}] "{method} {path} HTTP/1.1" {status} {size} "{ref}" "{agent}"')
        epoch = int((ts - ts.__class__(1970, 1, 1)).total_seconds())
        expected.append((addr, epoch, method, path, status, size, ref, agent))
    out = prs.parse_combined(lines_df(spark, lines)).orderBy("line_no").collect()
    got = [(r.ipnr, r.t, r.method, r.path, r.status, r.size, r.referrer, r.agent) for r in out]
    assert got == expected
