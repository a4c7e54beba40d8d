"""Finding secrets in whole texts.

One Aho-Corasick pass over a text finds every keyword that a secret can begin
with; regular expressions are tried only at those places. Token formats that carry
a checksum count only if it holds. Long hexadecimal strings have no keyword: a look
at every fourth byte finds the texts that can hold one.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.llm.ragged import Block, blocks
from staylens.sources.tables import read_table

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
# Tokens of 30 random characters and a CRC32 of these in six digits of base 62.
CHECKED = re.compile(r"(?:gh[opsur]|npm)_([A-Za-z0-9]{30})([A-Za-z0-9]{6})(?![A-Za-z0-9])")
# Five hyphens end the body, so an unfinished block is read up to the next one and no further.
KEY_BLOCK = re.compile(r"-----BEGIN ([A-Z ]{0,40}PRIVATE KEY)-----(?:[A-Za-z0-9+/=\s:,]++|-(?!----))*+-----END \1-----")

KEYWORDS = {
    **dict.fromkeys(["password", "passwd", "secret", "token", "apikey", "api_key"], "assign"),
    "akia": "access",
    **dict.fromkeys(["gho_", "ghp_", "ghs_", "ghu_", "ghr_", "npm_"], "checked"),
    "-----begin": "key_block",
}
BASE_KINDS = ["assign", "access", "hex"]
KINDS = [*BASE_KINDS, "checked", "key_block"]  # in the order that settles ties
PATTERNS = {"assign": ASSIGN, "access": ACCESS, "checked": CHECKED, "key_block": KEY_BLOCK}
DIGITS62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"

MARK = "[SECRET]"
SPAN = "struct<kind:string,start:int,end:int>"


def checksum62(body: str) -> str:
    """CRC32 of a text in six digits of base 62."""
    value, digits = zlib.crc32(body.encode()), ""
    for _ in range(6):
        value, digit = divmod(value, 62)
        digits = DIGITS62[digit] + digits
    return digits


def holds(kind: str, match: re.Match) -> bool:
    """Whether a match is long enough, or its checksum right."""
    if kind == "assign":
        return len(match[2]) >= 6
    if kind == "access":
        return len(match[0]) >= 20
    return kind != "checked" or checksum62(match[1]) == match[2]


@lru_cache(maxsize=1)
def automaton():
    import ahocorasick

    found = ahocorasick.Automaton()
    for word, kind in KEYWORDS.items():
        found.add_word(word, (kind, len(word)))
    found.make_automaton()
    return found


def spans(text: str, with_hex: bool = True) -> list[tuple[int, int, str]]:
    """Secrets of a text as (start, end, kind), in code points; those of one kind don't overlap."""
    # Lower case for A-Z alone, so that places stay the same.
    lowered = text.encode().lower().decode()
    hits = sorted((end + 1 - size, kind) for end, (kind, size) in automaton().iter(lowered))
    found, past = [], dict.fromkeys(KINDS, 0)
    for start, kind in hits:
        if start >= past[kind] and (match := PATTERNS[kind].match(text, start)):
            past[kind] = match.end()
            if holds(kind, match):
                found.append((start, match.end(), kind))
    if with_hex:
        found += [(m.start(), m.end(), "hex") for m in HEX.finditer(text)]
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


IS_HEX = np.zeros(256, dtype=bool)
IS_HEX[[*b"0123456789abcdef"]] = True


def may_hold_hex(block: Block) -> np.ndarray:
    """Texts that may hold 24 hexadecimal digits in a row: such a run covers six neighbours among every fourth byte."""
    seen = IS_HEX[block.data[::4]]
    marks = np.zeros(block.size, dtype=bool)
    if len(seen) >= 6:
        run = np.lib.stride_tricks.sliding_window_view(seen, 6)
        at = np.flatnonzero(run[:, 0] & run[:, 1] & run[:, 2] & run[:, 3] & run[:, 4] & run[:, 5]) * 4
        marks[block.row_of(at)] = True
        marks[block.row_of(np.minimum(at + 20, len(block.data) - 1))] = True
    return marks


def _span_array(found: list[list[tuple[int, int, str]]]) -> pa.Array:
    return pa.array([[{"kind": k, "start": a, "end": b} for a, b, k in row] for row in found], pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])))


def secret_spans(documents: DataFrame, returned: list[str] | None = None) -> DataFrame:
    """Add ``secrets``: the spans of all secrets in ``text``, by start, then kind.

    Places count code points; ends are exclusive. A null or empty text has none. A
    column already called secrets is replaced; ``returned`` names the columns to keep
    (default: all).
    """
    returned = [c for c in returned or documents.columns if c != "secrets"]
    others = [c for c in returned if c != "text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for block in blocks(batch.column(0)):
                found += [spans(block.text(row), with_hex) for row, with_hex in enumerate(may_hold_hex(block).tolist())]
            columns = [batch.column(0) if c == "text" else batch.column(1 + others.index(c)) for c in returned]
            yield pa.RecordBatch.from_arrays([*columns, _span_array(found)], names=[*returned, "secrets"])

    schema = documents.select(*returned).withColumn("secrets", F.lit(None).cast(f"array<{SPAN}>")).schema
    return documents.select("text", *others).mapInArrow(run, schema)


def redacted(text: str, found: list[tuple[int, int, str]]) -> str:
    """The text with a mark in place of each secret; overlapping ones share a mark."""
    parts, at = [], 0
    for start, end, _ in found:
        if start >= at:
            parts += [text[at:start], MARK]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def redact(documents: DataFrame) -> DataFrame:
    """Replace every secret in ``text`` by ``[SECRET]``; all columns and rows stay.

    ``n_chars``, where there is one, follows the new text. A text without secrets stays
    as it is, a null one null.
    """
    at = documents.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(at)
            changed, marks = [], []
            for block in blocks(texts):
                for row, with_hex in enumerate(may_hold_hex(block).tolist()):
                    text = block.text(row)
                    found = spans(text, with_hex)
                    marks.append(bool(found))
                    if found:
                        changed.append(redacted(text, found))
            new = pc.replace_with_mask(texts, pa.array(marks, pa.bool_()), pa.array(changed, texts.type))
            yield batch.set_column(at, "text", new)

    cleaned = documents.mapInArrow(run, documents.schema)
    if "n_chars" not in documents.columns:
        return cleaned
    return cleaned.withColumn("n_chars", F.coalesce(F.char_length("text").cast(documents.schema["n_chars"].dataType), "n_chars"))


def _named(spans_column: Column) -> Column:
    return F.array_join(F.transform(spans_column, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def _count(kind: str) -> Column:
    return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: how many secrets of each basic kind, a digest of their places, and all places."""
    found = secret_spans(read_table(spark, data_dir, "documents"), ["doc_id"])
    counts = [_count(kind).alias(f"n_{kind}") for kind in BASE_KINDS]
    base = F.filter("secrets", lambda s: s["kind"].isin(BASE_KINDS))
    return found.select("doc_id", *counts, F.sha2(_named(base).cast("binary"), 256).alias("base_sha256"), _named(F.col("secrets")).alias("spans"))
