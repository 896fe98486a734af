"""Secrets in text: known forms, and strings that a primed compressor can't shorten.

Known forms are assignments to secret-like names, access keys and long hex strings.  Beyond
them, a candidate near a sensitive word is measured: how many bytes does it add when its
surroundings are compressed with a dictionary of code and common identifiers?  Known words and
identifiers add little; strings that add nearly as much as noise are reported.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator
from itertools import pairwise

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

SPANS = "doc_id bigint, spans array<struct<kind:string,start:bigint,end:bigint>>"
KINDS = ("assign", "access", "hex", "novel")
_ASSIGN = re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{16,}")
_SENSITIVE = re.compile(r"(?i:passw|secret|token|api.?key|credential|private.?key|auth|bearer|access.?key)", re.ASCII)
_CANDIDATE = re.compile(r"[A-Za-z0-9+/_-]{16,}={0,2}")
_BETWEEN_LINES = " \t\r\n\\\"',+"  # also where the lines of a key are strings in code
_ALPHABETS = ("0123456789", "abcdef", "ghijklmnopqrstuvwxyz", "ABCDEF", "GHIJKLMNOPQRSTUVWXYZ")
# Names and words that often stand around secrets in code and configuration.
IDENTIFIERS = """access_token api_key apikey application authentication authorization bearer certificate
client_id client_secret config configuration connection credentials database default description
development document encoding environment example exports function hostname identifier import
integration interface localhost message module namespace package parameter password placeholder
private_key production properties public_key repository request response return secret_key security
server service session settings signature staging string template timestamp token undefined username
validation variable version abcdefghijklmnopqrstuvwxyz ABCDEFGHIJKLMNOPQRSTUVWXYZ 0123456789"""


def known_spans(text: str) -> list[tuple[int, str, int]]:
    """(start, kind, end) of the known forms, leftmost and without overlaps within a kind."""
    found = [(m.start(), "assign", m.end()) for m in _ASSIGN.finditer(text) if len(m[1]) >= 12]
    found += [(m.start(), "access", m.end()) for m in _ACCESS.finditer(text) if len(m[0]) >= 18]
    return found + [(m.start(), "hex", m.end()) for m in _HEX.finditer(text)]


class Novelty:
    """Marginal compressed size of strings against their surroundings and a dictionary."""

    def __init__(self, identifiers: str = IDENTIFIERS):
        words = zstandard.ZstdCompressionDict(identifiers.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        self._size = lambda text: len(self._compress(text.encode()))
        self._compress = zstandard.ZstdCompressor(level=3, dict_data=words).compress

    def of(self, candidate: str, around: str) -> float:
        """Compressed bytes that the candidate adds to its surroundings, as a share of what noise adds.

        The noise is as long and drawn from the same kinds of characters, so random strings are
        near 1 whatever their length, alphabet and surroundings.
        """
        around = around.replace(candidate, "")  # a secret given twice is still one
        alphabet = "".join(kind for kind in _ALPHABETS if not set(kind).isdisjoint(candidate)).encode() or b"+/_-"
        alone, draw = self._size(around), random.Random(0)
        samples = 1 + 128 // len(candidate)  # short strings vary more
        noise = [draw.randbytes(len(candidate)).translate((alphabet * 256)[:256]).decode() for _ in range(samples)]
        added = sum(self._size(around + n) - alone for n in noise) / samples
        return (self._size(around + candidate) - alone) / max(1, added)


def _near_words(text: str, context: int) -> Iterator[tuple[int, int]]:
    """Candidates close to a sensitive word on either side, and the lines that go on from them."""
    words = [m.span() for m in _SENSITIVE.finditer(text)]
    if not words:
        return
    far = context + 1
    for (_, left), (right, _) in pairwise([(0, -far), *words, (len(text) + far, 0)]):
        last = None
        for m in _CANDIDATE.finditer(text, max(0, left), min(right, len(text))):
            goes_on = last is not None and not text[last:m.start()].strip(_BETWEEN_LINES)
            if goes_on or m.start() - left <= context or right - m.end() <= context:
                last = m.end()
                yield m.span()


def novel_spans(text: str, novelty: Novelty, context: int, least: float) -> list[tuple[int, str, int]]:
    """Spans near a sensitive word that the compressor can hardly shorten."""
    found = []
    for start, end in _near_words(text, context):
        if novelty.of(text[start:end], text[max(0, start - 256):start] + text[end:end + 256]) >= least:
            found.append((start, "novel", end))
    return found


def find_secrets(docs: DataFrame, context: int = 64, least: float = 0.8) -> DataFrame:
    """``doc_id`` and the ``spans`` of secrets in every row's whole text, in order.

    A span has its kind (``assign``, ``access``, ``hex``, ``novel``) and its code points, the
    end exclusive; spans of the same start come in the order of the kinds.  Candidates for
    ``novel`` start within ``context`` code points after a sensitive word or end within as many
    before one; the next lines of a longer key belong to them.  They are reported from a novelty
    of ``least`` on, unless a known form covers them.  Null and empty texts have no spans;
    repeated rows are scanned each.
    """
    def scan(batches):
        novelty = Novelty()
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

        def spans(text: str | None) -> list[dict]:
            found = known_spans(text or "")
            found += [(a, k, b) for a, k, b in novel_spans(text or "", novelty, context, least)
                      if not any(start < b and a < end for start, _, end in found)]
            found.sort(key=lambda s: (s[0], KINDS.index(s[1])))
            return [{"kind": k, "start": a, "end": b} for a, k, b in found]

        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(map(spans, batch.column(1).to_pylist()), kind)], ["doc_id", "spans"])

    return docs.select("doc_id", "text").mapInArrow(scan, SPANS)
