"""Operators that look at each text on its own, over made-up rows with nulls, empty, long and repeated texts."""

import base64
import collections
import hashlib
import json
import os
import random
import re
import struct

import pytest
from tokenizers import Tokenizer

from doorstep.llm import bpe, html_text, quality_rules, secrets, token_files

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
WORD = re.compile(r"[^\x20\x09-\x0D]+")
TEXTS = [
    None,
    "",
    " \n\t ",
    "One small text.",
    "It's 42 o'clock, naïve café — ÀÉÎ ﬁn é  x <|endoftext|> ß İstanbul 東京",
    "same words again " * 40,
    "long " * 20_000 + "unbrokenword" * 2000,
    "line one\nline one\n\n  \nline two # $ | <",
    "One small text.",
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "clash", "clash") for i, t in enumerate(TEXTS)] + [(None, "no id", None, None), (3, "One small text.", "x", "y")]
    return spark.createDataFrame(rows, "doc_id long, text string, score string, word string")


def test_encoding_equals_the_tokenizer(docs):
    library = Tokenizer.from_file(TOKENIZER)
    rows = bpe.round_trip(docs, TOKENIZER).collect()
    assert len(rows) == len(TEXTS) + 2
    for row in rows:
        ids = library.encode(row.text or "", add_special_tokens=False).ids
        assert row.bpe.n_tokens == len(ids)
        assert row.bpe.ids_sha256 == hashlib.sha256(struct.pack(f"<{len(ids)}I", *ids)).hexdigest()
        assert row.bpe.decoded_sha256 == hashlib.sha256(library.decode(ids, skip_special_tokens=False).encode()).hexdigest()


def test_token_files_follow_the_ids_and_can_be_read_in_part(spark, docs, scratch):
    token_files.write_token_files(docs, f"{scratch}/tokens", TOKENIZER, 1)
    rows = token_files.token_index(spark, f"{scratch}/tokens").orderBy("start").collect()
    assert [r.doc_id for r in rows] == [None, 0, 1, 2, 3, 3, 4, 5, 6, 7, 8]
    assert [r.start for r in rows] == [sum(r.n_tokens for r in rows[:i]) for i in range(len(rows))]
    assert rows[1].n_tokens == 1
    library = Tokenizer.from_file(TOKENIZER)
    part = token_files.read_tokens(spark, f"{scratch}/tokens", 4, 5).collect()
    assert {r.doc_id: r.tokens for r in part} == {i: [*library.encode(TEXTS[i], add_special_tokens=False).ids, 1] for i in (4, 5)}
    token_files.write_token_files(docs.limit(0), f"{scratch}/none", TOKENIZER, 1)
    assert token_files.token_index(spark, f"{scratch}/none").count() == 0


def test_word_statistics_equal_a_plain_count(docs):
    for row in quality_rules.measured(docs.where("doc_id is not null")).collect():
        text = TEXTS[row.doc_id] or ""
        words = WORD.findall(text)
        windows = list(zip(words, words[1:], words[2:]))
        often = {w for w, n in collections.Counter(windows).items() if n > 1}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        repeated = {i + k for i, w in enumerate(windows) if w in often for k in range(3)}
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == expected


@pytest.mark.parametrize(
    ("style", "body", "shown"),
    [
        (".tab{display:none}.tab.active{display:block}", '<div class="tab">a</div><div class="tab active">b</div>', "b"),
        (".tab.active{display:block}.tab{display:none}", '<div class="tab">a</div><div class="active tab">b</div>', "b"),
        (".x{display:none}", '<p class=x style="display:block">a</p><p class=x>b</p>', "a"),
        (".x{display:none !important}", '<p class=x style="display:block">a</p><p>b</p>', "b"),
        (".x{visibility:hidden}.y{visibility:visible}", "<div class=x>a<p class=y>b</p><p>c</p></div>", "b"),
        (".x{display:none}.y{display:block;visibility:visible}", "<div class=x>a<p class=y>b</p></div>c", "c"),
        ("<!-- div.off,#gone{color:red;display:none} -->", "<div class=off>a</div><p class=off>b</p><p id=gone>c</p>", "b"),
        (".x{display:none}.x{display:flex}", "<div class=x>a</div><div hidden>b</div>", "a"),
        ("nav .x{display:none}.x:hover{display:none}", "<div class=x>a</div>", "a"),
        ("@import 'a';.x{visibility:hidden}", "<table class=x><tr><td>a<td>b</table>c", "c"),
        ("}}{{display:none", "a", "a"),
    ],
)
def test_the_rule_that_a_browser_prefers_decides_what_shows(style, body, shown):
    assert html_text.visible_text(f"<style>{style}</style>{body}") == shown


def test_rules_outvote_junk_without_labels(spark):
    prose = " ".join(f"word{i} reads well." for i in range(40))
    junk = " ".join(f"word{i}### reads%%% well" for i in range(40))
    shouting = " ".join(f"WORD{i}!! READS!! WELL!!" for i in range(40))
    rows = [(i, prose) for i in range(30)] + [(100, junk), (101, shouting), (102, "short"), (103, None)]
    judged = quality_rules.judge_quality(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id for r in judged.where("kept").collect()} == set(range(30))
    assert quality_rules.judge_quality(judged.select("doc_id", judged.doc_id.cast("string").alias("text")).limit(0)).count() == 0


def test_accuracies_of_simulated_rules_are_recovered(spark):
    # Made-up votes: a fifth of the documents are bad, and every rule errs and abstains on its own.
    right_on_good, right_on_bad = [0.95, 0.9, 0.97, 0.8, 0.92], [0.8, 0.7, 0.6, 0.75, 0.9]
    dice, rows = random.Random(5), []
    for i in range(20_000):
        good = dice.random() < 0.8
        votes = [0 if dice.random() < 0.2 else (1 if good else -1) * (1 if dice.random() < a else -1) for a in (right_on_good if good else right_on_bad)]
        rows.append((good, *votes))
    rules = [f"r{i}" for i in range(5)]
    voted = spark.createDataFrame(rows, ["good", *rules])
    learned = quality_rules.learn_accuracies(voted, rules)
    assert learned.share == pytest.approx(0.8, abs=0.03)
    assert learned.good == pytest.approx(right_on_good, abs=0.03)
    assert learned.bad == pytest.approx(right_on_bad, abs=0.06)
    judged = voted.withColumn("kept", quality_rules.quality(rules, learned) >= 0.5)
    assert judged.where("kept = good").count() > 0.95 * len(rows)
    assert judged.where("good and kept and least(r0, r1, r2, r3, r4) = -1").count() > 2_000
    assert quality_rules.learn_accuracies(voted.limit(0), rules) == (0.5, pytest.approx([0.98] * 5), pytest.approx([0.5] * 5))


def test_one_weak_rule_is_outvoted(spark):
    prose = [" ".join(f"word{chr(97 + i % 26)}{chr(97 + i // 26)}{chr(97 + k)} reads well." for i in range(40)) for k in range(20)]
    junk = " ".join(f"word{i}### reads%%% well" for i in range(40))
    refrain = "\n".join(f"first{i} second{i} third{i}.\nagain" for i in range(40))
    rows = [*enumerate(prose), (100, junk), (101, refrain)]
    judged = {r.doc_id: r for r in quality_rules.judge_quality(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert judged[101].repeated_lines == -1 and judged[101].repeated_words == 1 and judged[101].kept
    assert not judged[100].kept and not judged[100].base_failed


def test_structure_confirms_encoded_secrets():
    # Made-up credentials: a DER frame of small integers, and an unsigned token.
    numbers = b"".join(b"\x02\x01" + bytes([n]) for n in range(9))
    key = base64.b64encode(b"\x30" + bytes([len(numbers)]) + numbers).decode()
    long_key = base64.b64encode(b"\x30\x81\x96" + b"\x02\x01\x00" + b"\x02\x81\x90" + b"\x01" * 0x90).decode()
    header = base64.urlsafe_b64encode(json.dumps({"alg": "none"}).encode()).decode().rstrip("=")
    text = f"é {header}.e30.c2ln password= tooshort token: 'abcdefghijkl' AKIA{'A' * 14} {'0a' * 8}"
    kinds = [k for k, _, _ in secrets.pattern_spans(text) + secrets.structured_spans(text)]
    assert kinds == ["assign", "access", "hex", "signed_token"]
    assert secrets.redact(text) == "é [secret] password= tooshort [secret]' [secret] [secret]"
    assert secrets.is_der_private_key(base64.b64decode(key))
    assert not secrets.is_der_private_key(base64.b64decode(key)[:-1])
    assert secrets.structured_spans(f"x {long_key} y") == []
    assert secrets.pattern_spans("password: token: ABCDEFGHIJKLMNOP") == []


# Made-up keys: frames of the right structure around repeated bytes; their base64 needs no padding.
ED25519 = b"\x30\x2e\x02\x01\x00\x30\x05\x06\x03\x2b\x65\x70\x04\x22\x04\x20" + b"\x07" * 32
P256 = b"\x30\x81\x87\x02\x01\x00\x30\x13" + b"\x06" * 19 + b"\x04\x6d" + b"\x09" * 109
OPENSSH = b"openssh-key-v1\0" + b"\0\0\0\x04none" * 2 + b"\0\0\0\0" + b"\0\0\0\x01" + b"\0\0\0\x20" + b"k" * 32 + b"\0\0\0\x29" + b"s" * 41


@pytest.mark.parametrize(("kind", "key"), [("der_key", ED25519), ("der_key", P256), ("ssh_key", OPENSSH)])
def test_unpadded_keys_end_by_their_own_length(kind, key):
    encoded = base64.b64encode(key).decode()
    assert not encoded.endswith("=")
    wrapped = "\n".join(encoded[i : i + 64] for i in range(0, len(encoded), 64))
    begin, end = "-----BEGIN PRIVATE KEY-----\n", "\n-----END PRIVATE KEY-----"
    for before, after in ((begin, end), ("", "\nThen text"), ("", ""), ("a" * 50 + "\n", "\nword")):
        spans = secrets.structured_spans(before + wrapped + after)
        assert spans == [(kind, len(before), len(before) + len(wrapped))]
    assert secrets.redact(begin + wrapped + end) == f"{begin}[secret]{end}"
    assert len(secrets.structured_spans(f"{wrapped}\n{wrapped}")) == 2
    assert secrets.structured_spans(key.hex() + "ab") == [(kind, 0, 2 * len(key))]


# The ways in which keys stand in settings, logs and mails; the key itself is made up.
@pytest.mark.parametrize(
    ("line_break", "begin"),
    [("\\n", "-----BEGIN PRIVATE KEY-----\\n"), ("\\\\n", ""), ("\\r\\n", "\\r\\n"), ("\n    ", "key: |\n    "), ("\n> ", "> "), (" \n", ""), ("\r\n\t", "\t")],
)
def test_keys_are_found_however_their_lines_are_joined(line_break, begin):
    encoded = base64.b64encode(b"\x30\x81\x96\x02\x01\x00\x30\x01\x00\x04\x81\x8d" + b"\x07" * 141).decode()
    wrapped = line_break.join(encoded[i : i + 64] for i in range(0, len(encoded), 64))
    for end in ("", f"{line_break}-----END PRIVATE KEY-----", " and text"):
        assert secrets.structured_spans(begin + wrapped + end) == [("der_key", len(begin), len(begin) + len(wrapped))]
        assert secrets.redact(begin + wrapped + end) == f"{begin}[secret]{end}"


def test_scan_covers_every_row(docs):
    rows = secrets.scan_secrets(docs).select("doc_id", "secrets.*").collect()
    assert len(rows) == len(TEXTS) + 2
    assert {r.spans for r in rows} == {""} and {r.base_sha256 for r in rows} == {hashlib.sha256(b"").hexdigest()}


PAGES = {
    "<p>one<p>two <b>bold</b><br>next": "one\n\ntwo bold\nnext",
    "<ul><li>a<li>b<ol><li>c</ol></ul>d": "- a\n- b\n  1. c\n\nd",
    "<table><tr><th>Name<th>Size<tr><td>a long one<td>1</table>": "Name        Size\na long one  1",
    "<style>.off{display:none}</style><div class='x off'>no</div><i hidden>no</i><i style='display: none'>no</i>yes": "yes",
    "<script>var t='</p>';</script>5 < 6 &amp; <a title='a > b'>link</a>": "5 < 6 & link",
    "<pre>a\n  b</pre>": "a\n  b",
    "<head><title>T</title><p>Hello": "Hello",
    "<html><head><meta charset=utf-8><style>p{}</style>\nHello <b>you</b>": "Hello you",
    "<head><noscript><img src=x>no</noscript><title>T</title></head><body>Hello": "Hello",
    "<p>a<table>total <b>of</b> all<tr><td>1</td><td>2</td></tr><tr>more<td>3</table>b": "a\n\ntotal of all\nmore\n\n1  2\n3\n\nb",
    "<style>@media print{.a{color:red}.m{display:none}}.n{display:none}</style><p class=m>menu<p class=n>no": "menu",
    "<style>@media (max-width:9em){.m{display:none}}@media screen{.n{display:none}}</style><p class=m>menu<p class=n>no": "menu",
    "<style media=print>.m{display:none}</style><p class=m>menu": "menu",
    "": "",
    None: "",
    "<div>" * 5000 + "deep": "deep",
    "<a 'never closed> text": "text",
}


@pytest.mark.parametrize("page", PAGES)
def test_visible_text(page):
    assert html_text.visible_text(page) == PAGES[page]


def test_pages_keep_their_rows_and_columns(spark):
    pages = spark.createDataFrame([(1, "u", "<p>x"), (1, "u", "<p>x"), (None, None, None)], "page_id long, url string, html string")
    assert html_text.extract_text(pages).columns == ["page_id", "url", "text"]
    assert [r.text for r in html_text.extract_text(pages).collect()] == ["x", "x", ""]
