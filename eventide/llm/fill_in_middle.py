"""Fill-in-the-middle training texts, cut from seekable compressed texts.

A text is stored as independent zstandard frames of whole lines, each with the
number of lines and characters before it. To cut a text at a line, only the
frame that holds the line is decompressed; all others are passed on as they
are. The rearranged text is again a list of frames. Digests read the frames one
after the other, so a long text is never laid out whole.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from eventide.llm.tables import read

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
#: How a text is arranged: unchanged, prefix first, or suffix first.
PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"
#: A frame ends with the line that reaches this many bytes.
FRAME_BYTES = 1 << 16
DOCUMENTS_AT_ONCE = 64

FRAMED = "frames array<struct<lines: long, chars: long, data: binary>>, n long, marked boolean"
ARRANGED = "form string, prefix_chars long, middle_chars long, output array<binary>"
DIGESTS = "output_sha256 string, restored_sha256 string"


class Frame(NamedTuple):
    """Some whole lines of a text; ``lines`` and ``chars`` count what stands before them."""

    lines: int
    chars: int
    data: bytes


def compress(data: bytes) -> bytes:
    return zstandard.compress(data)


def decompress(frame: bytes) -> bytes:
    return zstandard.decompress(frame)


def count_lines(data: bytes) -> int:
    return data.count(b"\n") + (not data.endswith(b"\n") and data != b"")


def count_chars(data: bytes) -> int:
    return len(data.decode())


def frames_of(text: bytes, frame_bytes: int = FRAME_BYTES) -> list[Frame]:
    """The frames of a UTF-8 text, and an empty one that holds the totals."""
    frames, at, lines, chars = [], 0, 0, 0
    while at < len(text):
        end = text.find(b"\n", at + frame_bytes - 1) + 1 or len(text)
        part = text[at:end]
        frames.append(Frame(lines, chars, compress(part)))
        at, lines, chars = end, lines + count_lines(part), chars + count_chars(part)
    return [*frames, Frame(lines, chars, b"")]


class Cut(NamedTuple):
    """A place between two lines: frames before it, and the cut frame's parts, if it lies inside one."""

    frame: int
    chars: int
    head: bytes
    tail: bytes


def cut_at(frames: list[Frame], line: int) -> Cut:
    """Find the place after ``line`` lines; decompresses one frame at most."""
    at = bisect_right(frames, line, key=lambda f: f.lines) - 1
    within = line - frames[at].lines
    if within == 0:
        return Cut(at, frames[at].chars, b"", b"")
    data, end = decompress(frames[at].data), 0
    for _ in range(within):
        end = data.index(b"\n", end) + 1
    return Cut(at, frames[at].chars + count_chars(data[:end]), data[:end], data[end:])


def between(frames: list[Frame], start: Cut, end: Cut) -> list[bytes]:
    """Frames of the text from one cut to another."""
    if start.frame == end.frame:
        return [compress(part)] if (part := end.head[len(start.head) :]) else []
    first = start.frame + 1 if start.tail else start.frame
    whole = [f.data for f in frames[first : end.frame]]
    return [compress(part) for part in [start.tail] if part] + whole + [compress(part) for part in [end.head] if part]


def drawn(seed: int, doc_id: int | None) -> list[int]:
    """Four numbers below 2**32 that a document's id and the seed fix; a missing id counts as empty text."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    return [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]


def arranged(frames: list[Frame], form: str, first: int, last: int) -> tuple[int, int, list[bytes]]:
    """Cut a text after ``first`` and ``last`` lines and put the parts in the order of ``form``, each after its mark.

    Returns the characters of prefix and middle, and the frames of the result.
    """
    start, end = Cut(0, 0, b"", b""), Cut(len(frames) - 1, frames[-1].chars, b"", b"")
    a, b = cut_at(frames, first), cut_at(frames, last)
    prefix = [compress(PREFIX), *between(frames, start, a)]
    suffix = [compress(SUFFIX), *between(frames, b, end)]
    middle = [compress(MIDDLE), *between(frames, a, b)]
    output = prefix + suffix + middle if form == PREFIX_FIRST else suffix + prefix + middle
    return a.chars, b.chars - a.chars, output


def restored(output: Iterable[bytes], form: str) -> Iterator[bytes]:
    """The original text, frame by frame, from a rearranged one."""
    if form == PLAIN:
        yield from output
        return
    parts: dict[bytes, list[bytes]] = {PREFIX: [], MIDDLE: [], SUFFIX: []}
    part: list[bytes] = []
    for frame in output:
        # Rearranged texts hold no marks of their own, so a frame that is one begins a part.
        if (mark := decompress(frame)) in parts:
            part = parts[mark]
        else:
            part.append(frame)
    for part in parts.values():
        yield from part


def digest(frames: Iterable[bytes]) -> str:
    sha = hashlib.sha256()
    for frame in frames:
        sha.update(decompress(frame))
    return sha.hexdigest()


def _with_columns(df: DataFrame, inputs: list[str], outputs: str, make: Callable[..., tuple]) -> DataFrame:
    """``df`` with the columns that ``make`` returns for the values of each row's ``inputs``, a few rows at a time."""
    added = StructType.fromDDL(outputs)
    schema = StructType([*df.schema.fields, *added.fields])
    names, made_types = schema.names, to_arrow_schema(added).types

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, DOCUMENTS_AT_ONCE):
                part = batch.slice(start, DOCUMENTS_AT_ONCE)
                made = [make(*values) for values in zip(*[part.column(name).to_pylist() for name in inputs], strict=True)]
                columns = [pa.array(column, kind) for column, kind in zip(zip(*made, strict=True), made_types, strict=True)]
                yield pa.RecordBatch.from_arrays([*part.columns, *columns], names)

    return df.mapInArrow(run, schema)


def framed(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id, frames, n, marked``: each whole text as compressed frames, its number of lines, and whether it holds a mark.

    Null texts count as empty. The result can be stored and cut anew with other seeds.
    """

    def make(text: bytes | None) -> tuple:
        text = text or b""
        frames = frames_of(text)
        return [f._asdict() for f in frames], frames[-1].lines, any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE))

    rows = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).cast("binary").alias("text"))
    return _with_columns(rows, ["text"], FRAMED, make).drop("text")


def fill_in_middle(texts: DataFrame, seed: int, rate: float = 1.0, suffix_first: float = 0.5) -> DataFrame:
    """Rearrange framed ``texts`` for fill-in-the-middle training.

    ``rate`` is the share of texts that are rearranged, ``suffix_first`` the
    share of those that begin with the suffix. Empty texts and texts that hold
    a mark stay plain. Cuts lie between lines and depend on ``doc_id`` and
    ``seed`` alone, so repeated rows are cut alike. Returns ``doc_id, n, form,
    prefix_chars, middle_chars, output``; ``output`` lists zstandard frames that
    together hold the new text.
    """

    def make(doc_id: int | None, frames: list[dict], n: int, marked: bool) -> tuple:
        frames = [Frame(**f) for f in frames]
        one, two, use, order = drawn(seed, doc_id)
        if n == 0 or marked or use % 100 >= 100 * rate:
            return PLAIN, None, None, [f.data for f in frames[:-1]]
        form = SUFFIX_FIRST if order % 100 < 100 * suffix_first else PREFIX_FIRST
        return form, *arranged(frames, form, *sorted((one % (n + 1), two % (n + 1))))

    return _with_columns(texts, ["doc_id", "frames", "n", "marked"], ARRANGED, make).drop("frames", "marked")


def with_digests(texts: DataFrame) -> DataFrame:
    """Add SHA-256 digests of each rearranged text and of the original rebuilt from it."""
    return _with_columns(texts, ["output", "form"], DIGESTS, lambda output, form: (digest(output), digest(restored(output, form))))


def document_middles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents rearranged for fill-in-the-middle training, as digests."""
    return with_digests(fill_in_middle(framed(read(spark, tables_dir, "documents")), seed=7)).drop("output")
