"""Texts rearranged so that a model learns to fill in their middle.

A text is cut at two characters into a prefix, a middle and a suffix, and the middle is
moved to the end behind marks.  The cuts are drawn from a hash of the id, so every run
gives the same result.

Places are found on the UTF-8 bytes of many texts at once, read as 64-bit words.  One
bit marks each byte that ends a character; the running sum of a word's bits leads to the
word that holds a character, and a multiplication finds the byte inside it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.llm import bytetext as B
from pricelens.llm.tables import documents

MARKS = ("<P>", "<S>", "<M>")  # before the prefix, the suffix and the middle
PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"

_LOW = np.uint64(0x0101010101010101)
_HIGH = np.uint64(0x8080808080808080)
_ONE, _BYTE = np.uint64(1), np.uint64(8)


class Characters:
    """Finds characters in UTF-8 bytes by number, and numbers by place."""

    def __init__(self, data: np.ndarray):
        words = np.zeros(len(data) // 8 + 2, np.uint64)
        words.view(np.uint8)[: len(data)] = data
        follows = (words >> np.uint64(7)) & ~(words >> np.uint64(6)) & _LOW  # bytes inside a character
        self.ends = follows >> _BYTE
        self.ends[:-1] |= follows[1:] << np.uint64(56)
        self.ends ^= _LOW
        self.before = np.concatenate(([0], np.cumsum(np.bitwise_count(self.ends), dtype=np.int64)))

    def number(self, place: np.ndarray) -> np.ndarray:
        """How many characters end before each byte position."""
        word = place >> 3
        inside = (_ONE << (_BYTE * (place & 7).astype(np.uint64))) - _ONE
        return self.before[word] + np.bitwise_count(self.ends[word] & inside)

    def end(self, number: np.ndarray) -> np.ndarray:
        """The byte position behind each character, counted from 1; 0 for number 0."""
        word = np.maximum(np.searchsorted(self.before, number) - 1, 0)
        rank = (number - self.before[word]).astype(np.uint64)
        reached = self.ends[word] * _LOW  # in each byte, the characters that end up to there
        short = (((rank - _ONE) * _LOW | _HIGH) - reached) & _HIGH
        return np.where(number > 0, word * 8 + np.bitwise_count(short) + 1, 0)


def _arranged(marks: tuple[str, str, str]):
    before, after, middle = (m.encode() for m in marks)

    def run(batches):
        for batch in batches:
            draws = np.stack([batch.column(k).to_numpy() for k in (2, 3)])
            forms = batch.column(4).to_pylist()
            for texts in B.slices(batch.column(1)):
                rows = slice(texts.first, texts.first + len(texts.offsets) - 1)
                found = Characters(texts.data)
                first = found.number(texts.offsets[:-1])
                n = found.number(texts.offsets[1:]) - first
                cuts = np.sort(draws[:, rows] % (n + 1), 0)
                places = np.where(cuts > 0, found.end(first + cuts), texts.offsets[:-1])
                out, raw = [], texts.data.tobytes()
                for form, start, a, b, end in zip(forms[rows], texts.offsets[:-1].tolist(), *places.tolist(), texts.offsets[1:].tolist()):
                    if form == PLAIN:
                        out.append(raw[start:end])
                    elif form == PREFIX_FIRST:
                        out.append(b"".join((before, raw[start:a], after, raw[b:end], middle, raw[a:b])))
                    else:
                        out.append(b"".join((after, raw[b:end], before, raw[start:a], middle, raw[a:b])))
                plain = np.array([f == PLAIN for f in forms[rows]], bool)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(texts.first, len(n)), pa.array(n), batch.column(4).slice(texts.first, len(n)), pa.array(cuts[0], mask=plain),
                        pa.array(cuts[1] - cuts[0], mask=plain), pa.array(out, pa.binary()).view(pa.string()),
                    ],
                    ["id", "n", "form", "prefix_chars", "middle_chars", "output"],
                )

    return run


def fill_in_middle(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", seed: str = "1", plain_percent: int = 10, suffix_first_percent: int = 20,
    marks: tuple[str, str, str] = MARKS,
) -> DataFrame:
    """Rearrange every text around its middle.

    Returns ``id_column``, ``n`` (characters of the text), ``form``, ``prefix_chars``,
    ``middle_chars`` (NULL in plain rows) and ``output``.  ``plain_percent`` of the texts
    stay as they are, and of the others ``suffix_first_percent`` begin with the suffix.
    Texts that hold a mark stay plain too, so every output can be read back.  NULL counts
    as empty text, and empty texts are plain.  Rows are judged alone, so equal rows give equal
    results; a NULL id counts as an empty one in the draw.  Other columns of ``docs`` are ignored.
    """
    for mark in marks:
        if not mark or any(mark[0] in m[1:] or (m != mark and m.startswith(mark)) for m in marks) or marks.count(mark) > 1:
            raise ValueError("a mark must begin with a character that no mark repeats, and must not begin another")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_column).cast("string"), F.lit(""))), 256)
    draw = [F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long") for k in range(4)]
    text = F.coalesce(F.col(text_column), F.lit(""))
    marked = (text == "") | F.contains(text, F.lit(marks[0])) | F.contains(text, F.lit(marks[1])) | F.contains(text, F.lit(marks[2]))
    form = (
        F.when(marked | (draw[2] % 100 >= 100 - plain_percent), PLAIN).when(draw[3] % 100 < suffix_first_percent, SUFFIX_FIRST).otherwise(PREFIX_FIRST)
    )
    source = docs.select(F.col(id_column).alias("id"), text.alias("text"), draw[0].alias("one"), draw[1].alias("other"), form.alias("form"))
    kind = source.schema["id"].dataType.simpleString()
    made = source.mapInArrow(_arranged(marks), f"id {kind}, n long, form string, prefix_chars long, middle_chars long, output string")
    return made.withColumnRenamed("id", id_column)


def restored(output: Column, form: Column, marks: tuple[str, str, str] = MARKS) -> Column:
    """The text that an output was made from."""
    def arranged(first: str, second: str) -> dict[str, Column]:
        head = F.substring_index(output, marks[2], 1)
        return {first: F.substr(F.substring_index(head, second, 1), F.lit(len(first) + 1)), second: F.substring_index(head, second, -1)}

    middle = F.substring_index(output, marks[2], -1)
    whole = {f: F.concat(p[marks[0]], middle, p[marks[1]]) for f, p in ((PREFIX_FIRST, arranged(*marks[:2])), (SUFFIX_FIRST, arranged(marks[1], marks[0])))}
    return F.when(form == PREFIX_FIRST, whole[PREFIX_FIRST]).when(form == SUFFIX_FIRST, whole[SUFFIX_FIRST]).otherwise(output)


def fill_in_middle_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stored documents rearranged, as sizes and hashes of the outputs and of the texts read back from them."""
    made = fill_in_middle(documents(spark, data_dir))
    return made.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )
