"""Secret scanning against a plain reading of the rules. All credentials here are made up."""

import hashlib
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from feedsmith.llm.secrets import assigned_spans, find_secrets, redact, redact_secrets, secret_spans

WORDS = ["password", "PassWd", "api_key", "apikey", "toKen", "Ken", "=", ":", " ", "  ", '"', "'", "AKIA",
         "ABCD1234EFGH5678", "deadbeef01", "0123456789abcdef", "x", "é", "\n", "a.b-c", "secret"]


def by_the_rules(text):
    found = []
    pattern = r"""([Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    found += [(m.start(), 0, f"assign:{m.start()}:{m.end()}") for m in re.finditer(pattern, text) if len(m[2]) >= 6]
    found += [(m.start(), 1, f"access:{m.start()}:{m.end()}") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(m.start(), 2, f"hex:{m.start()}:{m.end()}") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return [entry[2] for entry in sorted(found)]


@settings(max_examples=500, deadline=None)
@given(st.lists(st.sampled_from(WORDS), max_size=25).map("".join))
def test_fixed_shapes(text):
    shaped, _ = secret_spans(text)
    assert [f"{s.kind}:{s.start}:{s.end}" for s in shaped] == by_the_rules(text)
    assert not by_the_rules(redact(text, "|")) or "|" in redact(text, "|")


def literals(text):
    return [text[span.start : span.end] for span in assigned_spans(text)]


def test_assigned_literals():
    assert literals('db_pwd = "h7Kq-22xLm!p"') == ["h7Kq-22xLm!p"]
    assert literals("clientSecret: h7Kq/22xLmpQ") == ["h7Kq/22xLmpQ"]
    assert literals("part = 'h7Kq-22xLm!p'\nother = part\nsigning_key = other") == ["h7Kq-22xLm!p"]
    assert literals('PRIVATE_KEY = "h7Kq-22x" + "Lm!p-91Zt"') == ["h7Kq-22x", "Lm!p-91Zt"]
    assert literals('title = "h7Kq-22xLm!p"') == []
    assert literals('password = "changeme"\npwd = "${DB_PWD}"\nkey: value') == []


def test_whole_literals_and_no_code():
    # Made-up values, not real credentials.
    assert redact('password = "h7Kq-22xLm!p"') == '[secret]"'
    assert literals('db_pwd = "h7Kq" + "-22x" + "Lm!p" + "9zQw"') == ["h7Kq", "-22x", "Lm!p", "9zQw"]
    assert literals("private_key = load_pem_private_key(data2)\nkey = sorted(items1)[0]\nauth = self.auth2.HandlerV2") == []
    assert literals('signing_key = """\nh7Kq-22x\nLm!p"9zQw\n"""') == ['\nh7Kq-22x\nLm!p"9zQw\n']
    assert literals("api_keys = [\n  'h7Kq-22xLm!p', 'plain',\n  b\"9zQw-81Rt?x\",\n]") == ["h7Kq-22xLm!p", "9zQw-81Rt?x"]
    assert literals('db_pwd: str = ("h7Kq-22x"\n  "Lm!p")') == ["h7Kq-22x", "Lm!p"]
    assert literals('pwd = "h7Kq-22xLm!p" + suffix') == ["h7Kq-22xLm!p"]
    assert literals('pwd = "h7Kq-22xLm!p') == [] and literals('pwd = """h7Kq') == []


def test_long_texts_of_code_take_linear_time():
    text = 'signing_key = ["a", "b", \'' * 20_000 + "key = (" * 20_000 + 'pwd = """' * 9_999
    assert isinstance(secret_spans(text), tuple)


def test_rows_of_every_kind(spark):
    secret = "password=Zx81kQpl"  # made up for the test
    rows = [(1, None, 1), (2, "", 1), (3, f"é {secret}", 1), (3, f"é {secret}", 1), (4, "word " * 50_000 + secret, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans int")
    found = find_secrets(docs).collect()
    assert [row.n_assign for row in found] == [0, 0, 1, 1, 1]
    assert found[2].spans == "assign:2:19"
    assert found[2].base_sha256 == hashlib.sha256(b"assign:2:19").hexdigest()
    assert found[0].base_sha256 == hashlib.sha256(b"").hexdigest()
    cleaned = redact_secrets(docs)
    assert cleaned.columns == docs.columns
    assert [row.text for row in cleaned.collect()][:3] == [None, "", "é [secret]"]
    assert find_secrets(docs.limit(0)).count() == 0


def test_constants_of_many_parts_are_reported_in_full():
    # Made-up values, not real credentials.
    parts = [f"Zq{k:03}xW" for k in range(100)]
    text = "joined = " + " + ".join(f'"{part}"' for part in parts) + "\ndb_password = joined\n"
    assert [text[span.start : span.end] for span in assigned_spans(text)] == parts
    doubled = 'a = "Zq1xWv7"\n' + "a = a + a\n" * 200 + "db_password = a\n"
    assert [doubled[span.start : span.end] for span in assigned_spans(doubled)] == ["Zq1xWv7"]
