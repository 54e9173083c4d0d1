import datetime as dt

from pyspark.sql import functions as F

from tidemark.functions.convert import iso_instant, strict_double, strict_int
from tidemark.functions.payload import parse_payload
from tidemark.schemas import EVENT_PAYLOAD
from tidemark.session import ensure_utc


def test_strict_int(spark):
    cases = {" 7 ": 7, "+7": 7, "007": 7, "-2": -2, "1.5": None, "7.0": None, "1e3": None, "XYZ": None,
             "2147483648": None, "-2147483648": -2147483648, "0x10": None, "": None, "3\n": None, None: None}
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = {r.s: r.i for r in df.select("s", strict_int("s").alias("i")).collect()}
    assert got == cases


def test_strict_double(spark):
    cases = {"1e3": 1000.0, " 2.50 ": 2.5, "-250": -250.0, "ABC": None, "1d": None, "1f": None,
             "Infinity": float("inf"), "0": 0.0, ".5": 0.5, None: None}
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = {r.s: r.d for r in df.select("s", strict_double("s").alias("d")).collect()}
    assert got == cases
    nan = df.sparkSession.createDataFrame([("NaN",)], "s string").select(F.isnan(strict_double("s"))).first()[0]
    assert nan


def test_iso_instant_is_strict_and_utc(spark):
    ensure_utc(spark)
    utc = dt.timezone.utc
    cases = {
        "2024-01-02T01:00:00+05:30": dt.datetime(2024, 1, 1, 19, 30, tzinfo=utc),
        "2026-03-02T00:59:32.375185+00:00": dt.datetime(2026, 3, 2, 0, 59, 32, 375185, tzinfo=utc),
        "2026-03-02T00:59:32Z": dt.datetime(2026, 3, 2, 0, 59, 32, tzinfo=utc),
        "2026-03-02T00:59:32": dt.datetime(2026, 3, 2, 0, 59, 32, tzinfo=utc),
        "junk": None, "1772409600": None, "2026-03-02 00:59:32": None, "2026-03-02": None,
        "2026-03-02T00:59:32.1234567Z": None, "": None, None: None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    rows = df.select("s", F.date_format(iso_instant("s"), "yyyy-MM-dd HH:mm:ss.SSSSSS").alias("t")).collect()
    got = {r.s: r.t for r in rows}
    want = {k: (v.strftime("%Y-%m-%d %H:%M:%S.%f") if v else None) for k, v in cases.items()}
    assert got == want


def test_parse_payload_keeps_good_fields_and_nulls_bad_ones(spark):
    rows = [
        '{"event_id":"a","user_id":"5","session_id":1.5,"amount":"12.5"}',
        '{"event_id":1772409600,"user_id":99999999999,"amount":NaN}',
        '{"event_id":"b","amount":"NaN"}',
        '{"event_id":"c","amount":"Infinity","user_id":3}',
        '[{"event_id":"d"}]', '{"event_id":"tr', "", None, "junk",
        '{"Event_ID":"e","user_id":7}',
    ]
    df = spark.createDataFrame([(r,) for r in rows], "raw string")
    parsed = df.select("raw", *parse_payload(F.col("raw"), EVENT_PAYLOAD)).collect()
    by = {r.raw: r for r in parsed}
    assert by[rows[0]].event_id == "a" and by[rows[0]].user_id is None and by[rows[0]].session_id is None
    assert by[rows[0]].amount is None
    assert by[rows[1]].event_id == "1772409600" and by[rows[1]].user_id is None
    assert by[rows[1]].amount != by[rows[1]].amount  # a bare NaN token is NaN
    assert by[rows[2]].amount is None and by[rows[3]].amount is None and by[rows[3]].user_id == 3
    for broken in rows[4:9]:
        assert all(by[broken][f] is None for f in EVENT_PAYLOAD.fieldNames())
    assert by[rows[9]].event_id is None and by[rows[9]].user_id == 7


def test_text_fields_keep_literal_number_text(spark):
    from tidemark.schemas import ORDER_PAYLOAD

    rows = ['{"order_id":7,"amount":1e3,"quantity":-2}', '{"order_id":"7","amount":553.830,"quantity":" 3"}',
            '{"order_id":"1.5","amount":NaN,"quantity":"1e3"}', '{"amount":12345678.9,"amount_old":1.5}',
            '{"amount":"12345678.9","note":"\\"amount\\": 4.5"}']
    df = spark.createDataFrame([(r,) for r in rows], "raw string")
    got = [tuple(r) for r in df.select(*parse_payload(F.col("raw"), ORDER_PAYLOAD)).select(
        "order_id", "amount", "quantity").collect()]
    assert got == [("7", "1e3", "-2"), ("7", "553.830", " 3"), ("1.5", "NaN", "1e3"),
                   (None, "12345678.9", None), (None, "12345678.9", None)]


def _int_rule(text):
    import re

    if text is None or not re.fullmatch(r" *[+-]?[0-9]+ *", text):
        return None
    value = int(text.strip())
    return value if -(2**31) <= value < 2**31 else None


def _double_rule(text):
    import math
    import re

    if text is None or not re.fullmatch(r" *[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|Infinity) *", text):
        return None
    value = float(text.strip())
    return "NaN" if math.isnan(value) else value


def test_conversions_match_a_plain_statement_of_the_rules(spark):
    from hypothesis import HealthCheck, given, settings
    from hypothesis import strategies as st

    alphabet = st.sampled_from(list("0123456789 +-.eE") + ["NaN", "Infinity", "x", "1_0", "\n", "2147483648"])
    texts = st.lists(alphabet, min_size=0, max_size=8).map("".join)
    samples = []

    @settings(max_examples=400, suppress_health_check=list(HealthCheck), deadline=None)
    @given(texts)
    def collect(text):
        samples.append(text)

    collect()
    samples += ["2147483647", "-2147483648", "2147483648", " 007 ", "1e3", ".5", "5.", "+NaN", None]
    df = spark.createDataFrame([(t,) for t in samples], "s string")
    rows = df.select("s", strict_int("s").alias("i"), strict_double("s").alias("d")).collect()
    for r in rows:
        assert r.i == _int_rule(r.s), r.s
        want = _double_rule(r.s)
        got = "NaN" if r.d is not None and r.d != r.d else r.d
        assert got == want, r.s


def test_iso_instant_matches_python_on_a_grid(spark):
    import itertools
    import re

    ensure_utc(spark)
    dates = ["2026-03-05", "2024-02-29", "2026-02-30", "2026-13-01", "026-03-05"]
    times = ["00:00:00", "23:59:59", "24:00:00", "12:60:00", "7:00:00"]
    fractions = ["", ".1", ".123456", ".1234567", "."]
    zones = ["", "Z", "+05:30", "-11:00", "+0530", "z", " UTC"]
    texts = [d + "T" + t + f + z for d, t, f, z in itertools.product(dates, times, fractions, zones)]
    texts += ["2026-03-05 10:00:00", "2026-03-05", "1772409600", ""]

    def rule(text):
        pattern = r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})?"
        if not re.fullmatch(pattern, text):
            return None
        try:
            parsed = dt.datetime.fromisoformat(text.replace("Z", "+00:00"))
        except ValueError:
            return None
        if parsed.tzinfo is None:
            parsed = parsed.replace(tzinfo=dt.timezone.utc)
        return parsed.astimezone(dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S.%f")

    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = {r.s: r.t for r in df.select("s", F.date_format(iso_instant("s"), "yyyy-MM-dd HH:mm:ss.SSSSSS").alias("t")).collect()}
    assert got == {t: rule(t) for t in texts}


def test_payload_parse_matches_python_json(spark):
    import json

    from hypothesis import HealthCheck, given, settings
    from hypothesis import strategies as st

    # made-up payloads: every field may be missing, null, text, an integer, a float or nested
    value = st.one_of(
        st.none(), st.text(alphabet="abcP 7.-", max_size=6), st.integers(-(2**40), 2**40),
        st.floats(allow_nan=False, allow_infinity=False, width=32), st.just({"n": 1}),
    )
    payload = st.dictionaries(st.sampled_from(EVENT_PAYLOAD.fieldNames()), value, max_size=7)
    samples = []

    @settings(max_examples=300, suppress_health_check=list(HealthCheck), deadline=None)
    @given(payload)
    def collect(p):
        samples.append(json.dumps(p))

    collect()

    def expected(raw):
        data = json.loads(raw)
        row = {}
        for field in EVENT_PAYLOAD.fields:
            v = data.get(field.name)
            kind = field.dataType.simpleString()
            if v is None or isinstance(v, bool):
                row[field.name] = None
            elif kind == "string":
                row[field.name] = v if isinstance(v, str) else json.dumps(v, separators=(",", ":"))
            elif kind == "int":
                row[field.name] = v if isinstance(v, int) and -(2**31) <= v < 2**31 else None
            else:
                row[field.name] = float(v) if isinstance(v, (int, float)) else None
        return row

    df = spark.createDataFrame([(s,) for s in samples], "raw string")
    rows = df.select("raw", *parse_payload(F.col("raw"), EVENT_PAYLOAD)).collect()
    for r in rows:
        assert {k: r[k] for k in EVENT_PAYLOAD.fieldNames()} == expected(r.raw), r.raw
