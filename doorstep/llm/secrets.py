"""Secrets in texts: credential patterns, plus encoded keys and tokens confirmed by their structure.

Patterns alone report assignments, access key ids and long hex strings.  Runs of
base64 or hex are also decoded, and reported only when the bytes parse: a DER
private key whose nested lengths fit exactly, an OpenSSH private key with its
length-prefixed fields, or a signed token whose header names an algorithm.  A key
ends by its own length, whatever text follows it.
"""

from __future__ import annotations

import base64
import binascii
import hashlib
import json
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Kinds of findings in the order in which equal starts are listed.
KINDS = ("assign", "access", "hex", "der_key", "ssh_key", "signed_token")

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
#: Characters of the shortest key worth parsing.
SHORTEST = 40
#: A line break inside a key: real or written as an escape, with blanks before it and an indent or quote marks after it.
LINE_BREAK = re.compile(r"[ \t]*+(?:\r?\n|(?:\\++r)?\\++n)[ \t>]*+")
#: Base64 of either alphabet, also wrapped over lines, up to a boundary line of PEM.  The letter of an escape begins none.
BASE64 = re.compile(rf"(?<!\\(?=[nrt]))[A-Za-z0-9+/_-]{{{SHORTEST},}}(?:{LINE_BREAK.pattern}(?!-----)[A-Za-z0-9+/_-]+)*={{0,2}}")
ANY_HEX = re.compile(r"[0-9a-fA-F]{64,}")
SIGNED = re.compile(r"(?<![A-Za-z0-9_-])(ey[A-Za-z0-9_-]{8,})\.([A-Za-z0-9_-]+)\.([A-Za-z0-9_-]*)")

Span = tuple[str, int, int]


def _der_item(data: bytes, at: int, end: int) -> tuple[int, int, int] | None:
    """Tag, start and end of the contents of the DER item at ``at``; None if its length doesn't fit."""
    if at + 2 > end:
        return None
    tag, length, start = data[at], data[at + 1], at + 2
    if length >= 0x80:
        count = length & 0x7F
        if not 1 <= count <= 4 or start + count > end:
            return None
        length, start = int.from_bytes(data[start : start + count]), start + count
    return (tag, start, start + length) if start + length <= end else None


def is_der_private_key(data: bytes) -> bool:
    """Whether the bytes are one private key of PKCS #1, PKCS #8 or SEC 1, with all lengths nested exactly."""
    outer = _der_item(data, 0, len(data))
    if not outer or outer[0] != 0x30 or outer[2] != len(data):
        return False
    items, at = [], outer[1]
    while at < outer[2]:
        item = _der_item(data, at, outer[2])
        if not item:
            return False
        items.append(item)
        at = item[2]
    tags = [t for t, _, _ in items]
    version_fits = bool(tags) and tags[0] == 0x02 and items[0][2] - items[0][1] == 1 and data[items[0][1]] <= 1
    return version_fits and (tags == [0x02] * 9 or tags[1:3] in ([0x30, 0x04], [0x04, 0xA0], [0x04, 0xA1]))


def openssh_key_size(data: bytes) -> int:
    """Size of the OpenSSH private key that the bytes begin with: its magic, then fields whose lengths fit; 0 if there is none."""
    at = len(b"openssh-key-v1\0")
    if data[:at] != b"openssh-key-v1\0":
        return 0
    for _ in range(3):
        if at + 4 > len(data):
            return 0
        at += 4 + int.from_bytes(data[at : at + 4])
    if at + 4 > len(data):
        return 0
    keys, at = int.from_bytes(data[at : at + 4]), at + 4
    # The public keys, and one field with all private ones; a key that was cut off takes all bytes.
    for _ in range(keys + 1):
        if at + 4 > len(data):
            return len(data)
        at += 4 + int.from_bytes(data[at : at + 4])
    return min(at, len(data))


def _from_base64(text: str) -> bytes:
    plain = "".join(text.split()).rstrip("=").replace("-", "+").replace("_", "/")
    plain = plain[: len(plain) - (len(plain) % 4 == 1)]
    return base64.b64decode(plain + "=" * (-len(plain) % 4))


def _is_signed_token(header: str) -> bool:
    try:
        fields = json.loads(_from_base64(header))
    except (binascii.Error, ValueError, RecursionError):
        return False
    return isinstance(fields, dict) and isinstance(fields.get("alg"), str)


def pattern_spans(text: str) -> list[Span]:
    """What the patterns alone find, each kind left to right without overlaps."""
    spans = [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    spans += [("access", *m.span()) for m in ACCESS.finditer(text)]
    return spans + [("hex", *m.span()) for m in HEX.finditer(text)]


def _key_at(symbols: str, at: int) -> tuple[str, int] | None:
    """Kind and end of the private key whose base64 begins at ``at``."""
    if len(symbols) - at < SHORTEST:
        return None
    kind, size = "der_key", 0
    if symbols[at] == "M":  # the tag of a DER sequence
        outer = _der_item(_from_base64(symbols[at : at + 8]), 0, 1 << 33)
        if outer and is_der_private_key(_from_base64(symbols[at : at - (-outer[2] * 4 // 3)])[: outer[2]]):
            size = outer[2]
    elif symbols.startswith("b3BlbnNzaC1rZXktdjEA", at):
        kind, size = "ssh_key", openssh_key_size(_from_base64(symbols[at:]))
    if not size:
        return None
    end = at - (-size * 4 // 3)
    return kind, len(symbols) if not symbols[end:].strip("=") else end


def _base64_keys(text: str) -> Iterator[Span]:
    """Private keys in base64; lines of other text may stand before and after them."""
    for run in BASE64.finditer(text):
        lines, parts, count, begin = [], [], 0, 0
        for end, after in [*(b.span() for b in LINE_BREAK.finditer(run[0])), (len(run[0]), 0)]:
            lines.append((count, run.start() + begin))
            parts.append(run[0][begin:end])
            count, begin = count + end - begin, after
        symbols, done = "".join(parts), 0
        for at, start in lines:
            if at >= done and (key := _key_at(symbols, at)):
                kind, done = key
                yield kind, start, max(begin + done - first for first, begin in lines if first < done)


def structured_spans(text: str) -> list[Span]:
    """Encoded private keys and signed tokens that parse."""
    spans = [("signed_token", *m.span()) for m in SIGNED.finditer(text) if _is_signed_token(m[1])]
    spans += _base64_keys(text)
    for match in ANY_HEX.finditer(text):
        data = bytes.fromhex(match[0][: len(match[0]) // 2 * 2])
        outer = _der_item(data, 0, len(data))
        if outer and is_der_private_key(data[: outer[2]]):
            spans.append(("der_key", match.start(), match.start() + 2 * outer[2]))
        elif size := openssh_key_size(data):
            spans.append(("ssh_key", match.start(), match.start() + 2 * size))
    return spans


def listed(spans: list[Span]) -> str:
    """``kind:start:end`` of every span by start, then kind, joined by commas."""
    return ",".join(f"{k}:{a}:{b}" for k, a, b in sorted(spans, key=lambda s: (s[1], KINDS.index(s[0]), s[2])))


def scan_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """All rows of ``docs`` with a struct ``secrets``.

    It holds the number of findings of each pattern (``n_assign``, ``n_access``,
    ``n_hex``), ``base_sha256`` of the pattern findings' list, and ``spans``, the
    list of all findings in code points with exclusive ends.  Null and empty
    texts have none, and an empty list.
    """

    @F.pandas_udf("n_assign long, n_access long, n_hex long, base_sha256 string, spans string")
    def found(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = []
            for value in texts:
                base = pattern_spans(value or "")
                kinds = [k for k, _, _ in base]
                digest = hashlib.sha256(listed(base).encode()).hexdigest()
                rows.append((*(kinds.count(k) for k in KINDS[:3]), digest, listed(base + structured_spans(value or ""))))
            yield pd.DataFrame(rows, columns=["n_assign", "n_access", "n_hex", "base_sha256", "spans"])

    return docs.withColumn("secrets", found(F.col(text)))


def without_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with every finding in ``text`` replaced by ``[secret]``; overlapping findings are replaced as one."""

    @F.pandas_udf("string")
    def cleaned(texts: pd.Series) -> pd.Series:
        return texts.map(redact, na_action="ignore")

    return docs.withColumn(text, cleaned(F.col(text)))


def redact(text: str) -> str:
    """The text with its secrets replaced."""
    out, done = [], 0
    for _, start, end in sorted(pattern_spans(text) + structured_spans(text), key=lambda s: s[1:]):
        if start >= done:
            out += [text[done:start], "[secret]"]
        done = max(done, end)
    return "".join(out) + text[done:] if out else text
