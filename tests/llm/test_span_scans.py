"""Personal data and secrets.  All names, numbers and credentials here are made up for the tests."""

import base64
import bz2
import gzip
import lzma
import re
import zlib
from urllib.parse import quote

from hypothesis import given, settings
from hypothesis import strategies as st

from stocklake.llm.personal_data import find_personal_data
from stocklake.llm.secret_scan import find_secrets, matches, scan


def found(df):
    return {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in df.collect()}


def test_personal_data_kinds_and_places(texts):
    cases = {1: "é mail a.b@c-d.org. now", 2: "at 10.0.0.255 and 1.2.3.256", 3: "card 4111 1111 1111 1111, not 4111 1111 1111 1112",
             4: "+1 (555) 010-0199 or +12", 5: None, 6: "", 7: "\x01a@b.c\x01", 8: "bank account DE89 3704 0044 0532 0130 00",
             9: "DE89 3704 0044 0532 0130 01", 10: "my ssn 123-45-6789", 11: "part 123-45-6789"}
    got = found(find_personal_data(texts(cases.items())))
    assert got == {1: [("email", 7, 18)], 2: [("ip", 3, 13)], 3: [("card", 5, 24)], 4: [("phone", 0, 17)], 5: [], 6: [],
                   7: [("email", 1, 6)], 8: [("iban", 13, 40)], 9: [], 10: [("social", 7, 18)], 11: []}


def test_bank_accounts_before_other_words(texts):
    accounts = ["BE68 5390 0754 7034", "AT61 1904 3002 3457 3201", "ES91 2100 0418 4502 0005 1332", "PL61 1090 1014 0000 0712 1981 2874",
                "DE89 3704 0044 0532 0130 00", "NO93 8601 1117 947", "BE68539007547034"]
    after = {"": [], " BIC": [], " EUR 50": [], " 12": [], " GKCC BE BB": [], f" {accounts[1]}": [accounts[1]]}
    cases = [(f"{before}{a}{end}", [a, *more]) for a in accounts for before in ("", "RE12 ") for end, more in after.items()]
    got = found(find_personal_data(texts([(i, text) for i, (text, _) in enumerate(cases)])))
    for i, (text, expected) in enumerate(cases):
        assert [text[start:end] for kind, start, end in got[i] if kind == "iban"] == expected


def test_very_long_runs_and_many_matches(texts):
    got = found(find_personal_data(texts([(1, "1" * 100_000), (2, "a." * 50_000), (3, "a@b.c " * 3000)])))
    assert got[1] == got[2] == [] and got[3] == [("email", 6 * i, 6 * i + 5) for i in range(3000)]


SECRET = "password=hunter2hunter2"


def test_nested_encodings_are_unwrapped():
    inner = base64.b64encode(gzip.compress(SECRET.encode())).decode()
    outer = quote(base64.b64encode(f"see {inner}".encode()).decode(), safe="")
    text = f"x {outer} y"
    spans = [s for s in scan(text) if s["kind"] == "assign"]
    assert [(s["start"] <= 3, s["base"]) for s in spans] == [(True, False)] and spans[0]["layer"] >= 2
    escaped = "p: " + "".join(f"\\u{ord(c):04x}" for c in SECRET)
    assert [(s["kind"], s["start"], s["end"]) for s in scan(escaped)] == [("assign", 3, len(escaped))]


def assigned(text):
    return [(s["start"], s["end"]) for s in scan(text) if s["kind"] == "assign"]


def test_decoded_layers_are_scanned_whatever_else_they_hold():
    plain = [f"\ufeff{SECRET}".encode(), f"a\u00a0b {SECRET}".encode(), f"\U0001f469\u200d\U0001f4bb {SECRET}".encode(),
             f"M\u00fcller {SECRET}".encode("latin-1"), SECRET.encode("utf-16"), f"BZ {SECRET}".encode()]
    packed = [zlib.compress(SECRET.encode(), level) for level in range(10)]
    twice = [gzip.compress(SECRET.encode("utf-16")), gzip.compress(zlib.compress(SECRET.encode())), bz2.compress(lzma.compress(SECRET.encode()))]
    large = gzip.compress(b"." * (1 << 26) + SECRET.encode(), 1)
    for data in [*plain, *packed, *twice, large]:
        code = base64.b64encode(data).decode()
        assert assigned(f"x {code} y") == [(2, 2 + len(code))]


def test_percent_encoded_binary_data():
    noise = " ".join(str(i * i) for i in range(100))
    for data in (gzip.compress(f"{noise} {SECRET}".encode(), mtime=0), zlib.compress(SECRET.encode()), f"M\u00fcller {SECRET}".encode("latin-1")):
        code = quote(data, safe="")
        (start, end), *more = assigned(f"caf\u00e9 \u20ac {code}")
        assert start >= 7 and end <= 7 + len(code) and not more


def test_wrapped_and_prefixed_base64():
    noise = " ".join(str(i * i) for i in range(100))
    for data in (gzip.compress(f"{noise} {SECRET}".encode()), f"{'n' * 50}{SECRET} {noise}".encode()):
        code = base64.encodebytes(data).decode()
        for text in (code, code.replace("\n", "\r\n"), code.replace("\n", "\n  "), code.replace("\n", "\\n")):
            assert len(assigned(f"file:\n{text}")) == 1
        for prefix in ("/", "/v1/", "get-", "data_", "k"):
            assert assigned(f"see {prefix}{base64.b64encode(data).decode()}")
    lines = base64.encodebytes(f"{'n' * 50}{SECRET} {noise}".encode()).decode()
    assert assigned(lines) == [(0, 2 * 77 - 1)]  # the two lines that the secret is on


def test_secret_rows(texts):
    got = found(find_secrets(texts([(1, f"é {SECRET}"), (2, None), (3, ""), (4, "AKIA" + "A1" * 7), (4, "token=short")])))
    assert got[1] == [("assign", 2, 25)] and got[2] == got[3] == []
    assert find_secrets(texts([])).count() == 0 and find_personal_data(texts([])).count() == 0


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from(["token", "api_Key", "=", ": ", "'", "AKIA", "0123456789abcdef", "ABCDEFGHIJKLMNOP", "é", " ", "%41"])).map("".join))
def test_plain_matches_equal_the_plain_patterns(text):
    hexes = [("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
    assert [m for m in matches(text) if m[0] == "hex"] == hexes
    assert {(s["kind"], s["start"], s["end"]) for s in scan(text) if s["base"]} == set(matches(text))
